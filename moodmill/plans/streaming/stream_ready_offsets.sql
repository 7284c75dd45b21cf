WITH offsets AS (
    SELECT *, msg_offset - min(msg_offset) OVER rising = row_number() OVER rising - 1 AS ready
    FROM (SELECT DISTINCT topic, partition_no, msg_offset FROM topic_messages)
    WINDOW rising AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
)
SELECT topic, partition_no, count(*) AS n_messages, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, max(msg_offset) FILTER (ready) AS ready_offset,
       count(*) FILTER (NOT ready) AS n_waiting
FROM offsets
GROUP BY topic, partition_no
