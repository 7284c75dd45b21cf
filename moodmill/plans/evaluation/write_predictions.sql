SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY batch_no, pos) - 1 AS row_no, gt, pred
FROM ({{usable_outputs}})
