-- Counts and ratios for each group `g` of `predictions` and each class that occurs in it.
SELECT g, label_id,
       count_if(gt = label_id)::BIGINT AS support,
       count_if(pred = label_id)::BIGINT AS n_predicted,
       count_if(gt = pred)::BIGINT AS n_correct,
       n_correct / greatest(n_predicted, 1) AS class_precision,
       n_correct / greatest(support, 1) AS class_recall,
       2 * n_correct / (support + n_predicted) AS class_f1
FROM (SELECT g, gt, pred, unnest(list_distinct([gt, pred])) AS label_id FROM predictions)
GROUP BY g, label_id
