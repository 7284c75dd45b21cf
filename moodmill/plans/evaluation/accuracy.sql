WITH outputs AS (SELECT *, gt IS NOT NULL AND pred IS NOT NULL AS usable FROM ({{judged_outputs}}))
SELECT run_id, count_if(usable)::BIGINT AS n_usable, count_if(NOT usable)::BIGINT AS n_skipped,
       avg((pred = gt)::INTEGER) AS accuracy,
       list_max(map_values(histogram(gt) FILTER (usable))) / n_usable AS majority_share
FROM outputs
GROUP BY run_id
