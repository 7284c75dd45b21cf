-- The rows of `examples` with the `tokens` of their sentence. While a word is being merged, each of its
-- pieces stands between two spaces of its own, so that `replace` joins a pair from left to right.
WITH RECURSIVE words AS (
    SELECT sentence, unnest(parts) AS word, generate_subscripts(parts, 1) AS word_no
    FROM (SELECT sentence, regexp_extract_all(sentence, '[^ \t\n\x0B\f\r]+') AS parts
          FROM (SELECT DISTINCT sentence FROM examples))
), merging(word, spelling, depth) AS (
    SELECT word, ' ' || array_to_string(regexp_extract_all(word, '.'), '  ') || '</w> ', 0
    FROM (SELECT DISTINCT word FROM words)
    UNION ALL
    SELECT word,
           arg_min(replace(spelling, ' ' || left_piece || '  ' || right_piece || ' ',
                           ' ' || left_piece || right_piece || ' '), merge_rank),
           depth + 1
    FROM (SELECT *, unnest(pieces) AS left_piece, unnest(pieces[2:]) AS right_piece
          FROM (SELECT *, regexp_extract_all(spelling, '[^ ]+') AS pieces FROM merging))
    JOIN bpe_merges USING (left_piece, right_piece)
    GROUP BY word, depth
), word_pieces AS (
    SELECT word, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS piece_no
    FROM (SELECT word, regexp_extract_all(arg_max(spelling, depth), '[^ ]+') AS pieces FROM merging GROUP BY word)
), spelled AS (
    SELECT sentence,
           list(coalesce(token_id, (SELECT token_id FROM vocab_pieces WHERE piece = '<unk>'))
                ORDER BY word_no, piece_no) AS ids
    FROM words JOIN word_pieces USING (word) LEFT JOIN vocab_pieces USING (piece)
    GROUP BY sentence
)
SELECT examples.*, CASE WHEN examples.sentence IS NOT NULL THEN coalesce(ids, []) END AS tokens
FROM examples LEFT JOIN spelled USING (sentence)
