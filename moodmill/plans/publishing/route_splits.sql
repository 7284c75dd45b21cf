SELECT record_id, coalesce(split IN ('train', 'val', 'test'), false) AS accepted,
       CASE WHEN accepted THEN dataset || '_' || split END AS topic
FROM feedback
