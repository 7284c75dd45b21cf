SELECT run_id, batch_no, pos, {{probabilities}} FROM ({{judged_outputs}})
