SELECT run_id, epoch_no, macro_f1 AS "f1" FROM ({{epoch_metrics}})
