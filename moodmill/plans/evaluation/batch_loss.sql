SELECT run_id, batch_no, count(*) AS n_usable, avg({{loss}}) AS mean_loss
FROM ({{usable_outputs}})
GROUP BY run_id, batch_no
