-- Each ordered pair's record going into each target season.
-- uses: game_sides target_seasons
SELECT
    target AS season, team_id AS team1_id, opponent_id AS team2_id, count(*) AS games,
    avg(result) AS result_mean,
    coalesce(avg(result) FILTER (g.season = target - 1), avg(result)) AS result_last
FROM game_sides AS g JOIN target_seasons ON g.season >= 2003 AND g.season < target
GROUP BY target, team_id, opponent_id
