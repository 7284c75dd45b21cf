WITH examples AS (SELECT * FROM ({{usable_feedback}}) WHERE split = 'test'), mistakes AS (
    SELECT *, list_max(z) - z[gt + 1] AS margin FROM ({{saved_scores}}) WHERE pred != gt
)
SELECT dataset, gt,
       (row_number() OVER (PARTITION BY dataset, gt ORDER BY margin DESC, record_id))::INTEGER AS place,
       record_id, sentence, pred, margin
FROM mistakes
QUALIFY place <= 10
