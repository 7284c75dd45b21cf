WITH steps AS (
    SELECT topic, partition_no, msg_offset,
           lag(msg_offset, 1, -1) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) + 1 AS expected
    FROM topic_messages
)
SELECT topic, partition_no, expected AS gap_start, msg_offset - 1 AS gap_end, msg_offset - expected AS n_missing
FROM steps
WHERE msg_offset > expected
