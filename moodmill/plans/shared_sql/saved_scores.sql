-- The rows of `examples` scored by the model `saved`.
WITH inputs AS (SELECT *, 'saved' AS model_name FROM ({{encoded_examples}}))
SELECT * FROM ({{scored_inputs}})
