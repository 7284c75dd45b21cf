WITH examples AS (
    SELECT record_id, sentence, (SELECT token_id FROM vocab_pieces WHERE piece = '<unk>') AS unknown_id
    FROM feedback
)
SELECT record_id, tokens AS token_ids, len(tokens)::INTEGER AS n_tokens,
       len(list_filter(tokens, lambda id: id = unknown_id))::INTEGER AS n_unknown
FROM ({{tokenized_examples}})
