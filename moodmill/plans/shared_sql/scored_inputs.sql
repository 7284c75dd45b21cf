-- The rows of `inputs` with the logits `z` and the `pred` that their `model_name` gives their `input_ids`.
WITH sums AS (
    SELECT model_name, input_ids, [sum(w0), sum(w1), sum(w2)] AS total
    FROM (SELECT *, unnest(input_ids) AS token_id FROM (SELECT DISTINCT model_name, input_ids FROM inputs))
    JOIN model_weights USING (model_name, token_id)
    GROUP BY ALL
)
SELECT inputs.*,
       CASE WHEN inputs.input_ids IS NOT NULL THEN coalesce(total, [0.0, 0.0, 0.0]::DOUBLE[]) END AS z,
       (list_position(z, list_max(z)) - 1)::INTEGER AS pred
FROM inputs LEFT JOIN sums USING (model_name, input_ids)
