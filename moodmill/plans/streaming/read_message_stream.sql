SELECT topic, partition_no, msg_offset, try(decode(msg_key)) AS key_text, try(decode(msg_value)) AS value_text,
       octet_length(msg_value)::INTEGER AS n_bytes
FROM (SELECT DISTINCT topic, partition_no, msg_offset, msg_key, msg_value FROM topic_messages)
