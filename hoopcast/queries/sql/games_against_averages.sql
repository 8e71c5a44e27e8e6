-- uses: game_metrics
SELECT
    phase, season, day_num, team_id, opponent_id, result, pts, pie,
    avg(result) OVER (PARTITION BY team_id, opponent_id) AS result_mean,
    avg(pts) OVER (PARTITION BY team_id) AS pts_mean,
    avg(pie) OVER (PARTITION BY team_id) AS pie_mean
FROM game_metrics
WHERE season BETWEEN 2003 AND 2017
