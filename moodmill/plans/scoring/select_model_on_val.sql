WITH examples AS (SELECT * FROM ({{usable_feedback}}) WHERE split IN ('val', 'test')), inputs AS (
    SELECT *, unnest((SELECT list(DISTINCT model_name) FROM model_weights)) AS model_name
    FROM ({{encoded_examples}})
), results AS (
    SELECT dataset, model_name,
           count(*) FILTER (split = 'val') AS n_val,
           avg((pred = gt)::INTEGER) FILTER (split = 'val') AS val_accuracy,
           count(*) FILTER (split = 'test') AS n_test,
           avg((pred = gt)::INTEGER) FILTER (split = 'test') AS test_accuracy
    FROM ({{scored_inputs}})
    GROUP BY dataset, model_name
)
SELECT * FROM results
WHERE n_val > 0
QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY val_accuracy DESC, model_name) = 1
