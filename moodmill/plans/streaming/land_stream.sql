SELECT topic, partition_no, msg_offset, is_valid, sentences, labels, label_ids FROM ({{parsed_messages}})
