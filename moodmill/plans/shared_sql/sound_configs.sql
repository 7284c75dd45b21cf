-- The run configurations that are complete and in range, with their topic.
SELECT *, dataset || '_' || run_mode AS topic
FROM run_configs
WHERE dataset IS NOT NULL AND run_mode IN ('train', 'test')
  AND model_name IN (SELECT model_name FROM model_weights)
  AND epochs >= 1 AND batches_per_epoch >= 1 AND num_warmup_steps >= 0
  AND isfinite(lr) AND lr > 0 AND max_length >= 2 AND add_special_tokens IS NOT NULL
