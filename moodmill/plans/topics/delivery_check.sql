WITH sent AS (
    SELECT dataset || '_' || split AS topic, sentence, sentiment, encoded_sentiment
    FROM feedback WHERE split IN ('train', 'val', 'test')
), arrived AS (
    SELECT topic, sentence, label, label_id FROM ({{unbatch}})
), outcomes AS (
    SELECT topic, 'matched' AS outcome FROM (FROM sent INTERSECT ALL FROM arrived)
    UNION ALL SELECT topic, 'missing' FROM (FROM sent EXCEPT ALL FROM arrived)
    UNION ALL SELECT topic, 'extra' FROM (FROM arrived EXCEPT ALL FROM sent)
)
SELECT topic,
       count_if(outcome != 'extra')::BIGINT AS n_records,
       count_if(outcome != 'missing')::BIGINT AS n_examples,
       count_if(outcome = 'matched')::BIGINT AS n_matched,
       count_if(outcome = 'missing')::BIGINT AS n_missing,
       count_if(outcome = 'extra')::BIGINT AS n_extra
FROM outcomes
GROUP BY topic
