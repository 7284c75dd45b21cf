WITH examples AS (SELECT * FROM ({{usable_feedback}}) WHERE split = 'val'), inputs AS (
    SELECT *, 'saved' AS model_name, [{{start_id}}] || tokens[:max_length - 2] || [{{end_id}}] AS input_ids
    FROM (SELECT *, unnest([8, 16, 32, 64, 128, 256]) AS max_length FROM ({{tokenized_examples}}))
)
SELECT max_length, count(*) AS n_records, count_if(len(tokens) > max_length - 2)::BIGINT AS n_truncated,
       avg((pred = gt)::INTEGER) AS accuracy, avg({{loss}}) AS mean_loss
FROM ({{scored_inputs}})
GROUP BY max_length
