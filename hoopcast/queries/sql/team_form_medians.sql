-- uses: game_metrics
SELECT target::INT AS season, team_id, median(pts::DOUBLE) AS pts_median, median(pie) AS pie_median
FROM game_metrics AS g
JOIN range(2007, 2019) AS seasons (target) ON g.season >= 2003 AND g.season < target
GROUP BY target, team_id
