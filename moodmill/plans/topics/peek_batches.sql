SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY msg_offset, partition_no))::INTEGER AS place,
       partition_no, msg_offset, sentences, labels, label_ids
FROM ({{parsed_messages}})
WHERE msg_offset >= 1
QUALIFY place <= 10
