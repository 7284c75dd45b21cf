WITH records AS (
    SELECT file_id, record_no,
           sentence IS NULL OR label IS NULL OR label_id IS NULL AS incomplete,
           NOT incomplete AND label_id NOT IN (0, 1, 2) AS bad_label
    FROM ({{read_examples}})
), faults AS (
    SELECT file_id, count_if(incomplete) AS incomplete, count_if(bad_label) AS bad_label,
           min(record_no) AS first_bad_record
    FROM records WHERE records.incomplete OR records.bad_label GROUP BY file_id
)
SELECT file_id,
       CASE WHEN split IS NULL OR split NOT IN ('train', 'val', 'test') THEN 'unknown_split'
            WHEN elements IS NULL THEN 'unreadable'
            WHEN len(elements) = 0 THEN 'empty'
            WHEN first_bad_record IS NOT NULL THEN 'bad_records'
            ELSE 'ok' END AS status,
       len(elements)::INTEGER AS n_records,
       CASE WHEN elements IS NOT NULL THEN coalesce(incomplete, 0) END::INTEGER AS n_incomplete,
       CASE WHEN elements IS NOT NULL THEN coalesce(bad_label, 0) END::INTEGER AS n_bad_label,
       first_bad_record
FROM ({{file_arrays}}) LEFT JOIN faults USING (file_id)
