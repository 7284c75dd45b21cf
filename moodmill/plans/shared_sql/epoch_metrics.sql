-- Accuracy and macro averages for each epoch of each logged run.
WITH predictions AS (SELECT struct_pack(run_id, epoch_no) AS g, gt, pred FROM ({{usable_outputs}}))
SELECT g.run_id, g.epoch_no, * EXCLUDE (g) FROM ({{macro_summary}})
