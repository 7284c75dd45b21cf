WITH classes AS ({{class_metrics}})
SELECT run_id, 'macro' AS averaging, avg(class_precision) AS avg_precision, avg(class_recall) AS avg_recall,
       avg(class_f1) AS avg_f1
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted', sum(class_precision * support) / sum(support),
       sum(class_recall * support) / sum(support), sum(class_f1 * support) / sum(support)
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'micro', sum(n_correct) / sum(n_predicted), sum(n_correct) / sum(support),
       2 * sum(n_correct) / sum(support + n_predicted)
FROM classes GROUP BY run_id
