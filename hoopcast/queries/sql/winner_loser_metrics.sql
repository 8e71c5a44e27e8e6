-- uses: metric_values
WITH counted AS (
    SELECT own.*
    FROM metric_values AS own
    SEMI JOIN metric_values AS opp
        ON opp.phase = own.phase AND opp.season = own.season AND opp.day_num = own.day_num
        AND opp.team_id = own.opponent_id AND opp.opponent_id = own.team_id
        AND opp.result = 1 - own.result AND opp.metric = own.metric AND opp.value IS NOT NULL
    WHERE own.season BETWEEN 2003 AND 2017 AND own.value IS NOT NULL
)
SELECT
    metric,
    count(value) // 2 AS games,
    avg(value) FILTER (result = 1) AS winner_mean,
    avg(value) FILTER (result = 0) AS loser_mean,
    stddev_samp(value) FILTER (result = 1) AS winner_sd,
    stddev_samp(value) FILTER (result = 0) AS loser_sd
FROM unnest(['pts', 'pos', 'off_rtg', 'def_rtg', 'net_rtg', 'astr', 'tor', 'tsp', 'efgp', 'ftar',
             'orp', 'drp', 'rp', 'pie']) AS names (metric)
LEFT JOIN counted USING (metric)
GROUP BY metric
