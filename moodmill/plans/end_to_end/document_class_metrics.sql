WITH scored AS (
    SELECT (doc_id % 10 + 10) % 10 AS tenth,
           CASE WHEN toxic = 1 THEN 0 WHEN quality = 0 THEN 1 ELSE 2 END AS gt,
           [2 * len(regexp_extract_all(text, 'idiot|worthless')),
            50 * len(regexp_extract_all(text, '[!#$%&*|]')) / greatest(length(text), 1),
            1]::DOUBLE[] AS z
    FROM documents JOIN labels USING (doc_id)
    WHERE text IS NOT NULL
), predictions AS (
    SELECT CASE WHEN tenth <= 6 THEN 'train' WHEN tenth = 7 THEN 'val' ELSE 'test' END AS g, gt,
           (list_position(z, list_max(z)) - 1)::INTEGER AS pred
    FROM scored
)
SELECT g AS split, * EXCLUDE (g) FROM ({{per_class}})
