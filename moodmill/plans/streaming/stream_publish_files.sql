SELECT file_id, batch_id, dataset || '_' || split AS topic, list(sentence ORDER BY record_no) AS sentences,
       list(label ORDER BY record_no) AS labels, list(label_id ORDER BY record_no) AS label_ids
FROM (SELECT *, (row_number() OVER (PARTITION BY file_id ORDER BY record_no) - 1) // 4 AS batch_id
      FROM ({{complete_records}}) WHERE split IN ('train', 'val', 'test'))
GROUP BY file_id, batch_id, topic
