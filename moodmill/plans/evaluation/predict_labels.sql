SELECT run_id, batch_no, pos, pred, pred = gt AS is_correct FROM ({{judged_outputs}})
