SELECT run_id, epoch_no, macro_precision AS "precision" FROM ({{epoch_metrics}})
