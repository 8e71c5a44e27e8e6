-- Each team's form going into each target season.
-- uses: game_metrics target_seasons
SELECT
    target AS season, team_id, count(*) AS games,
    avg(pts) AS pts_mean,
    avg(pie) AS pie_mean,
    avg(pts) FILTER (g.season = target - 1) AS pts_last,
    avg(pie) FILTER (g.season = target - 1) AS pie_last,
    avg(pts) FILTER (g.season >= target - 2) AS pts_mean2,
    avg(pie) FILTER (g.season >= target - 2) AS pie_mean2
FROM game_metrics AS g JOIN target_seasons ON g.season >= 2003 AND g.season < target
GROUP BY target, team_id
