WITH examples AS (SELECT dataset, sentence FROM feedback WHERE sentence IS NOT NULL), sorted AS (
    SELECT dataset, count(*) AS n_records, list_sort(list(len(tokens) + 2)) AS lengths
    FROM ({{tokenized_examples}})
    GROUP BY dataset
)
SELECT dataset, pct, n_records, lengths[(pct * n_records + 99) // 100]::INTEGER AS token_length
FROM (SELECT *, unnest([50, 90, 95, 99]) AS pct FROM sorted)
