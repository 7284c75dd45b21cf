WITH examples AS (SELECT * FROM ({{usable_examples}}) WHERE ends_with(topic, '_test')),
predictions AS (SELECT topic AS g, gt, pred FROM ({{saved_scores}}))
SELECT g AS topic, n AS n_examples, * EXCLUDE (g, n) FROM ({{macro_summary}})
