WITH examples AS (SELECT record_id, sentence FROM feedback WHERE sentence IS NOT NULL), cells AS (
    SELECT record_id, unnest(range(32)) AS dimension, unnest(embedding) AS value
    FROM (SELECT record_id, unnest(input_ids) AS token_id FROM ({{encoded_examples}}))
    LEFT JOIN token_vectors USING (token_id)
), pooled AS (
    SELECT record_id, 1 AS layer_no, list(mean ORDER BY dimension) AS inputs
    FROM (SELECT record_id, dimension, avg(coalesce(value::DOUBLE, 0)) AS mean FROM cells GROUP BY ALL)
    GROUP BY record_id
), hidden AS (
    SELECT record_id, 2 AS layer_no,
           list(tanh(bias::DOUBLE + list_dot_product(weights::DOUBLE[], inputs)) ORDER BY unit_no) AS inputs
    FROM pooled JOIN head_weights USING (layer_no)
    GROUP BY record_id
), outputs AS (
    SELECT record_id, list(bias::DOUBLE + list_dot_product(weights::DOUBLE[], inputs) ORDER BY unit_no) AS z
    FROM hidden JOIN head_weights USING (layer_no)
    GROUP BY record_id
)
SELECT record_id, {{probabilities}}, (list_position(z, list_max(z)) - 1)::INTEGER AS pred FROM outputs
