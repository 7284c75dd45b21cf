-- Each split file with the elements of its JSON array, null if it is unreadable.
SELECT file_id, dataset, split,
       CASE WHEN json_valid(file_text) THEN
           CASE WHEN json_type(file_text) = 'ARRAY' THEN json_extract(file_text, '$[*]') END
       END AS elements
FROM split_files
