-- The examples of valid messages that have a sentence and a true class.
SELECT topic, partition_no, msg_offset, pos, sentence, label_id AS gt
FROM ({{unbatch}})
WHERE sentence IS NOT NULL AND label_id IN (0, 1, 2)
