WITH available AS (
    SELECT topic, count(DISTINCT (partition_no, msg_offset)) AS n FROM ({{usable_examples}}) GROUP BY topic
), sound AS (
    SELECT config_id, topic, coalesce(n, 0) AS n_available FROM ({{sound_configs}}) LEFT JOIN available USING (topic)
)
SELECT config_id,
       CASE WHEN topic IS NULL THEN 'refused' WHEN n_available = 0 THEN 'empty'
            WHEN n_available < batches_per_epoch THEN 'short' ELSE 'ready' END AS status,
       topic, n_available
FROM run_configs LEFT JOIN sound USING (config_id)
