SELECT dataset, split, batch_id, list(sentence ORDER BY pos) AS sentences,
       list(sentiment ORDER BY pos) AS labels, list(encoded_sentiment ORDER BY pos) AS label_ids
FROM ({{assign_batches}}) JOIN feedback USING (record_id, dataset, split)
GROUP BY dataset, split, batch_id
