SELECT topic, partition_no, msg_offset, batch_id, sentences, labels, label_ids
FROM ({{parsed_messages}})
WHERE is_valid
