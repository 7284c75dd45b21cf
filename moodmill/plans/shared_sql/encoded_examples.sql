-- The rows of `examples` with their `tokens` and their `input_ids` for a max_length of 32.
SELECT *, CASE WHEN tokens IS NOT NULL THEN [{{start_id}}] || tokens[:30] || [{{end_id}}] END AS input_ids
FROM ({{tokenized_examples}})
