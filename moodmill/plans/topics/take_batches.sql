SELECT topic,
       (row_number() OVER (PARTITION BY topic ORDER BY msg_offset, partition_no) - 1)::INTEGER AS batch_no,
       partition_no, msg_offset, sentences, labels, label_ids
FROM ({{parsed_messages}})
WHERE is_valid
QUALIFY batch_no < 250
