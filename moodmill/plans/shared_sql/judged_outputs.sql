-- One row per logged output. Its logits `z` are null unless it is scored, its `gt` unless that is a class.
SELECT run_id, batch_no, pos, epoch_no,
       CASE WHEN gt IN (0, 1, 2) THEN gt END AS gt,
       CASE WHEN len(logits) = 3 AND isfinite(logits[1]) AND isfinite(logits[2]) AND isfinite(logits[3])
            THEN logits::DOUBLE[] END AS z,
       (list_position(z, list_max(z)) - 1)::INTEGER AS pred
FROM (SELECT DISTINCT * FROM logged_outputs)
