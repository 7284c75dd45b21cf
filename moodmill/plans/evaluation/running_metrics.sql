WITH per_batch AS (
    SELECT run_id, batch_no, label_id, count_if(gt = label_id) AS n_true, count_if(pred = label_id) AS n_predicted,
           count_if(gt = label_id AND pred = label_id) AS n_correct
    FROM (SELECT *, unnest([0, 1, 2]) AS label_id FROM ({{usable_outputs}}))
    GROUP BY ALL
), so_far AS (
    SELECT run_id, batch_no, sum(n_true) OVER earlier AS support, sum(n_predicted) OVER earlier AS predicted,
           sum(n_correct) OVER earlier AS correct
    FROM per_batch
    WINDOW earlier AS (PARTITION BY run_id, label_id ORDER BY batch_no)
)
SELECT run_id, batch_no, sum(support)::BIGINT AS n_so_far, sum(correct) / sum(support) AS accuracy,
       avg(correct / greatest(predicted, 1)) AS macro_precision,
       avg(correct / greatest(support, 1)) AS macro_recall,
       avg(2 * correct / (support + predicted)) AS macro_f1
FROM so_far
WHERE support + predicted > 0
GROUP BY run_id, batch_no
