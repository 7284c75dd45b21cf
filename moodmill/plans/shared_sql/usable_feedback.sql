-- The feedback that has a sentence and a true class.
SELECT record_id, dataset, split, sentence, encoded_sentiment AS gt
FROM feedback
WHERE sentence IS NOT NULL AND encoded_sentiment IN (0, 1, 2)
