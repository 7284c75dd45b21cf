-- The logged outputs that are scored and have a true class.
SELECT * FROM ({{judged_outputs}}) WHERE gt IS NOT NULL AND z IS NOT NULL
