WITH examples AS (
    SELECT *, (SELECT token_id FROM vocab_pieces WHERE piece = '<unk>') AS unknown_id
    FROM ({{unbatch}}) WHERE sentence IS NOT NULL
), widths AS (
    SELECT *, max(len(input_ids)) OVER (PARTITION BY topic, partition_no, msg_offset) AS width
    FROM ({{encoded_examples}})
)
SELECT topic, count(*) AS n_examples,
       sum(len(tokens))::BIGINT AS n_tokens,
       sum(len(list_filter(tokens, lambda id: id = unknown_id)))::BIGINT AS n_unknown,
       count_if(len(tokens) > 30)::BIGINT AS n_truncated,
       sum(greatest(len(tokens) - 30, 0))::BIGINT AS n_dropped,
       sum(width - len(input_ids))::BIGINT AS n_pad_longest,
       sum(32 - len(input_ids))::BIGINT AS n_pad_fixed
FROM widths
GROUP BY topic
