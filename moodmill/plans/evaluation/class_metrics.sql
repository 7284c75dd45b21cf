WITH predictions AS (SELECT run_id AS g, gt, pred FROM ({{usable_outputs}}))
SELECT g AS run_id, * EXCLUDE (g) FROM ({{per_class}})
