-- uses: metric_values
SELECT
    target::INT AS season, team_id, metric,
    avg(value) AS value_mean,
    avg(value) FILTER (v.season = target - 1) AS value_last,
    avg(value) FILTER (v.season >= target - 2) AS value_mean2,
    avg(value) FILTER (v.season >= target - 3) AS value_mean3
FROM metric_values AS v
JOIN range(2007, 2019) AS seasons (target) ON v.season >= 2003 AND v.season < target
GROUP BY target, team_id, metric
