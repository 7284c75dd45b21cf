WITH predictions AS (SELECT struct_pack(run_id, batch_no) AS g, gt, pred FROM ({{usable_outputs}}))
SELECT g.run_id, g.batch_no, n AS n_usable, * EXCLUDE (g, n) FROM ({{macro_summary}})
