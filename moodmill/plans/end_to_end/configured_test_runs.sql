WITH examples AS (
    SELECT *, dense_rank() OVER (PARTITION BY topic ORDER BY msg_offset, partition_no) AS place
    FROM ({{usable_examples}})
    WHERE ends_with(topic, '_test')
), inputs AS (
    SELECT struct_pack(config_id, n_batches := max(place) OVER (PARTITION BY config_id)) AS g, gt, model_name,
           CASE WHEN add_special_tokens THEN [{{start_id}}] || tokens[:max_length - 2] || [{{end_id}}]
                ELSE tokens[:max_length] END AS input_ids
    FROM ({{sound_configs}}) JOIN ({{tokenized_examples}}) USING (topic)
    WHERE run_mode = 'test' AND place <= batches_per_epoch
), predictions AS ({{scored_inputs}})
SELECT g.config_id, g.n_batches, n AS n_examples, * EXCLUDE (g, n) FROM ({{macro_summary}})
