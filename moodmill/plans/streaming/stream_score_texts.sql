WITH examples AS (SELECT * FROM ({{unbatch}}) WHERE sentence IS NOT NULL)
SELECT topic, partition_no, msg_offset, pos, pred, 1 / {{odds_total}} AS confidence FROM ({{saved_scores}})
