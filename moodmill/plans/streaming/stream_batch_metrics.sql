WITH examples AS (SELECT * FROM ({{usable_examples}}) WHERE ends_with(topic, '_test')), predictions AS (
    SELECT struct_pack(topic, partition_no, msg_offset) AS g, gt, pred, {{loss}} AS loss FROM ({{saved_scores}})
)
SELECT g.topic, g.partition_no, g.msg_offset, n::INTEGER AS n_usable, mean_loss,
       accuracy, macro_precision, macro_recall, macro_f1
FROM ({{macro_summary}}) JOIN (SELECT g, avg(loss) AS mean_loss FROM predictions GROUP BY g) USING (g)
