WITH outputs AS ({{judged_outputs}}), losses AS (
    SELECT run_id, epoch_no, avg(batch_loss) AS mean_loss
    FROM (SELECT run_id, epoch_no, batch_no, avg({{loss}}) AS batch_loss FROM outputs GROUP BY ALL)
    GROUP BY ALL
), counts AS (
    SELECT run_id, epoch_no, count(DISTINCT batch_no) AS n_batches, count(*) - count(pred) AS n_unscored,
           count(pred = gt) AS n_usable, avg((pred = gt)::INTEGER) AS accuracy
    FROM outputs
    GROUP BY ALL
)
SELECT run_id, epoch_no, n_batches, n_unscored, n_usable, mean_loss, accuracy,
       lag(mean_loss) OVER (PARTITION BY run_id ORDER BY epoch_no) AS previous_loss
FROM counts JOIN losses USING (run_id, epoch_no)
