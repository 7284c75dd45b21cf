-- One row per message, with its status and, if it is valid, its arrays.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(value_text) THEN
                  CASE WHEN json_type(value_text) = 'OBJECT' THEN value_text END
              END AS payload
    FROM ({{read_message_stream}})
), fields AS (
    SELECT *, json_extract_string(payload, '$.sentences[*]') AS texts,
           json_extract_string(payload, '$.labels[*]') AS names,
           json_extract_string(payload, '$.label_ids[*]') AS ids,
           json_type(payload, '$.label_ids[*]') AS id_types
    FROM objects
), judged AS (
    SELECT *, CASE
        WHEN coalesce(n_bytes, 0) = 0 THEN 'empty'
        WHEN payload IS NULL THEN 'malformed'
        WHEN json_type(payload, '$.sentences') IS DISTINCT FROM 'ARRAY'
          OR json_type(payload, '$.labels') IS DISTINCT FROM 'ARRAY'
          OR json_type(payload, '$.label_ids') IS DISTINCT FROM 'ARRAY'
          OR NOT list_has_all(['BIGINT', 'UBIGINT', 'NULL'], id_types)
          OR list_count(TRY_CAST(ids AS INTEGER[])) != list_count(ids) THEN 'bad_field'
        WHEN len(texts) = 0 OR len(texts) != len(names) OR len(texts) != len(ids) THEN 'bad_length'
        ELSE 'valid'
    END AS status
    FROM fields
)
SELECT topic, partition_no, msg_offset,
       CASE WHEN regexp_full_match(key_text, '[0-9]{1,18}') THEN key_text::BIGINT END AS batch_id,
       status,
       status = 'valid' AS is_valid,
       CASE WHEN status = 'valid' THEN len(texts) ELSE 0 END::INTEGER AS n_examples,
       CASE WHEN status = 'valid' THEN texts END AS sentences,
       CASE WHEN status = 'valid' THEN names END AS labels,
       CASE WHEN status = 'valid' THEN TRY_CAST(ids AS INTEGER[]) END AS label_ids
FROM judged
