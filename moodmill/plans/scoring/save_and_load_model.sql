WITH examples AS (SELECT record_id, sentence FROM feedback WHERE split = 'val' AND sentence IS NOT NULL),
inputs AS (
    SELECT *, unnest((SELECT list(DISTINCT model_name) FROM model_weights)) AS model_name
    FROM ({{encoded_examples}})
)
SELECT model_name, record_id, z[1] AS logit_0, z[2] AS logit_1, z[3] AS logit_2 FROM ({{scored_inputs}})
