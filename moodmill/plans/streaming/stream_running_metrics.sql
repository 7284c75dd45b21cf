WITH examples AS (SELECT * FROM ({{usable_examples}}) WHERE ends_with(topic, '_val') OR ends_with(topic, '_test')),
predictions AS (SELECT topic AS g, gt, pred FROM ({{saved_scores}}))
SELECT g AS topic, * EXCLUDE (g) FROM ({{per_class}})
