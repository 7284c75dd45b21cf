SELECT topic, partition_no, msg_offset, key_text, value_text, count(*) AS n_deliveries
FROM ({{read_message_stream}}) JOIN topic_messages USING (topic, partition_no, msg_offset)
GROUP BY ALL
