WITH examples AS (SELECT * FROM ({{unbatch}}) WHERE sentence IS NOT NULL), widths AS (
    SELECT *, max(len(input_ids)) OVER (PARTITION BY topic, partition_no, msg_offset) AS width
    FROM ({{encoded_examples}})
)
SELECT topic, partition_no, msg_offset, pos,
       list_resize(widths.input_ids, width, (SELECT token_id FROM vocab_pieces WHERE piece = '<pad>')) AS input_ids,
       list_resize(list_transform(widths.input_ids, lambda id: 1), width, 0) AS attention_mask
FROM widths
