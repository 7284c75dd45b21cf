SELECT run_id, epoch_no, macro_recall AS "recall" FROM ({{epoch_metrics}})
