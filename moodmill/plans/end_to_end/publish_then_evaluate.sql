WITH examples AS (SELECT * FROM ({{complete_records}}) WHERE split = 'test' AND label_id IN (0, 1, 2)),
predictions AS (SELECT dataset AS g, label_id AS gt, pred FROM ({{saved_scores}}))
SELECT g AS dataset, * EXCLUDE (g) FROM ({{per_class}})
