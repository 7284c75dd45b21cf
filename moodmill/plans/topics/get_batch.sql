WITH messages AS ({{parsed_messages}}), indexes AS (
    SELECT topic, unnest(range(count(*))) AS idx FROM messages GROUP BY topic
), candidates AS (
    SELECT * FROM messages WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY topic, msg_offset ORDER BY partition_no) = 1
)
SELECT indexes.topic, idx, partition_no, msg_offset, label_ids
FROM indexes ASOF JOIN candidates ON indexes.topic = candidates.topic AND idx <= msg_offset
