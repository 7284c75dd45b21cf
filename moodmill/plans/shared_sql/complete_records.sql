-- The records of the split files that have all three fields.
SELECT * FROM ({{read_examples}})
WHERE sentence IS NOT NULL AND label IS NOT NULL AND label_id IS NOT NULL
