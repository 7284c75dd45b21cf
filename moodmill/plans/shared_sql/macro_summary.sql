-- Accuracy and macro averages for each group `g` of `predictions`.
SELECT g, sum(support)::BIGINT AS n, sum(n_correct) / sum(support) AS accuracy,
       avg(class_precision) AS macro_precision, avg(class_recall) AS macro_recall, avg(class_f1) AS macro_f1
FROM ({{per_class}})
GROUP BY g
