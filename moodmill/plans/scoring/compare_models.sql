WITH examples AS (SELECT * FROM ({{usable_feedback}}) WHERE split = 'test'),
inputs AS (SELECT *, unnest(['base', 'saved']) AS model_name FROM ({{encoded_examples}})),
pairs AS (
    SELECT record_id, dataset, gt, min(pred) FILTER (model_name = 'base') AS old_pred,
           min(pred) FILTER (model_name = 'saved') AS new_pred
    FROM ({{scored_inputs}})
    GROUP BY ALL
)
SELECT dataset, gt, count(*) AS n_records,
       count_if(old_pred = gt AND new_pred = gt)::BIGINT AS n_both,
       count_if(old_pred != gt AND new_pred = gt)::BIGINT AS n_fixed,
       count_if(old_pred = gt AND new_pred != gt)::BIGINT AS n_broken,
       count_if(old_pred != gt AND new_pred != gt)::BIGINT AS n_neither,
       count_if(old_pred != new_pred)::BIGINT AS n_changed
FROM pairs
GROUP BY dataset, gt
