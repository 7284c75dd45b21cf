WITH starts AS (
    SELECT topic, partition_no, min(msg_offset) AS first_offset
    FROM topic_messages
    WHERE epoch_us(sent_at) >= epoch_us(TIMESTAMP '2025-03-15 00:00:00')
    GROUP BY ALL
)
SELECT topic, partition_no, msg_offset, is_valid, n_examples
FROM ({{parsed_messages}}) JOIN starts USING (topic, partition_no)
WHERE msg_offset >= first_offset
