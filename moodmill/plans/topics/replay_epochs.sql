WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY topic ORDER BY msg_offset, partition_no) - 1 AS batch_no,
           count(*) OVER (PARTITION BY topic) AS n
    FROM ({{parsed_messages}})
    WHERE is_valid AND ends_with(topic, '_train')
)
SELECT topic, epoch_no * n + batch_no AS step_no, epoch_no, partition_no, msg_offset, n_examples
FROM (SELECT *, unnest([0, 1, 2]) AS epoch_no FROM numbered)
