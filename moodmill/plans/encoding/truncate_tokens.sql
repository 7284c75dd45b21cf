WITH examples AS (SELECT record_id, sentence FROM feedback WHERE sentence IS NOT NULL)
SELECT record_id, input_ids, greatest(len(tokens) - 30, 0)::INTEGER AS n_dropped FROM ({{encoded_examples}})
