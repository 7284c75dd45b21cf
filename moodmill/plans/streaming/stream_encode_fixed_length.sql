WITH examples AS (SELECT * FROM ({{unbatch}}) WHERE sentence IS NOT NULL)
SELECT topic, partition_no, msg_offset, pos, label_id,
       list_resize(encoded.input_ids, 32, (SELECT token_id FROM vocab_pieces WHERE piece = '<pad>')) AS input_ids,
       list_resize(list_transform(encoded.input_ids, lambda id: 1), 32, 0) AS attention_mask
FROM ({{encoded_examples}}) AS encoded
