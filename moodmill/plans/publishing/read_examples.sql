SELECT file_id, record_no::INTEGER AS record_no, dataset, split,
       element ->> '$.Sentence' AS sentence,
       element ->> '$.Sentiment' AS label,
       CASE WHEN json_type(element, '$.Encoded_sentiment') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(element ->> '$.Encoded_sentiment' AS INTEGER) END AS label_id
FROM (SELECT file_id, dataset, split, unnest(elements) AS element, generate_subscripts(elements, 1) - 1 AS record_no
      FROM ({{file_arrays}}))
