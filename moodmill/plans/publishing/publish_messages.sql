WITH ends AS (
    SELECT topic, max(msg_offset) + 1 AS next_offset FROM topic_messages WHERE partition_no = 0 GROUP BY topic
)
SELECT topic, 0 AS partition_no, batch_id + coalesce(next_offset, 0) AS msg_offset, batch_id,
       sentences, labels, label_ids
FROM (SELECT *, dataset || '_' || split AS topic FROM ({{collate_batches}})) LEFT JOIN ends USING (topic)
