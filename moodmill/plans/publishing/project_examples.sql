SELECT record_id, dataset, split, sentence, sentiment AS label, encoded_sentiment AS label_id,
       coalesce(sentence IS NOT NULL AND encoded_sentiment IN (0, 1, 2), false) AS is_usable
FROM feedback
