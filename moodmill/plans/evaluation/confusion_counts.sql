WITH counts AS (SELECT run_id, gt, pred, count(*) AS n FROM ({{usable_outputs}}) GROUP BY ALL), cells AS (
    SELECT *, unnest([0, 1, 2]) AS pred
    FROM (SELECT run_id, unnest([0, 1, 2]) AS gt FROM (SELECT DISTINCT run_id FROM counts))
)
SELECT run_id, gt, pred, coalesce(n, 0) AS n_outputs FROM cells LEFT JOIN counts USING (run_id, gt, pred)
