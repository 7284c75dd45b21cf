SELECT topic, partition_no, msg_offset, batch_id, status, n_examples FROM ({{parsed_messages}})
