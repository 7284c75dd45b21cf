SELECT run_id, count(*)::INTEGER AS n_classes, n_classes > 2 AS refused,
       CASE WHEN NOT refused THEN coalesce(min(class_precision) FILTER (label_id = 1), 0) END AS binary_precision,
       CASE WHEN NOT refused THEN coalesce(min(class_recall) FILTER (label_id = 1), 0) END AS binary_recall,
       CASE WHEN NOT refused THEN coalesce(min(class_f1) FILTER (label_id = 1), 0) END AS binary_f1
FROM ({{class_metrics}})
GROUP BY run_id
