WITH examples AS (SELECT * FROM ({{usable_feedback}}) WHERE split = 'train'),
inputs AS (SELECT *, 'base' AS model_name FROM ({{encoded_examples}})),
scored AS (SELECT gt, input_ids, count(*) OVER () AS n, {{probabilities}} FROM ({{scored_inputs}}))
SELECT token_id, count(*) AS n_occurrences,
       sum((prob_0 - (gt = 0)::INTEGER) / n) AS grad_0,
       sum((prob_1 - (gt = 1)::INTEGER) / n) AS grad_1,
       sum((prob_2 - (gt = 2)::INTEGER) / n) AS grad_2
FROM (SELECT * EXCLUDE (input_ids), unnest(input_ids) AS token_id FROM scored)
GROUP BY token_id
