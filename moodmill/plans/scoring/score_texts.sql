WITH examples AS (SELECT record_id, sentence FROM feedback)
SELECT record_id, z[1] AS logit_0, z[2] AS logit_1, z[3] AS logit_2, pred FROM ({{saved_scores}})
