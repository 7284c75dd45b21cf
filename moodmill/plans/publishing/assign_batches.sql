SELECT record_id, dataset, split, ordinal // 4 AS batch_id, (ordinal % 4)::INTEGER AS pos
FROM (SELECT *, row_number() OVER (PARTITION BY dataset, split ORDER BY record_id) - 1 AS ordinal
      FROM feedback WHERE split IN ('train', 'val', 'test'))
