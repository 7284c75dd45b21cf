SELECT run_id, least(floor(10 * confidence), 9)::INTEGER AS band, count(*) AS n_outputs,
       avg(confidence) AS mean_confidence, avg((pred = gt)::INTEGER) AS accuracy
FROM (SELECT *, 1 / {{odds_total}} AS confidence FROM ({{usable_outputs}}))
GROUP BY run_id, band
