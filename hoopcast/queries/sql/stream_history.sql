-- uses: game_metrics team_seeds
SELECT DISTINCT
    g.season, day_num, g.team_id AS team1_id, opponent_id AS team2_id, result,
    coalesce(s1.seed, 8) AS team1_seed, coalesce(s2.seed, 8) AS team2_seed,
    pts AS team1_pts, opp_pts AS team2_pts, pie AS team1_pie, opp_pie AS team2_pie
FROM game_metrics AS g
LEFT JOIN team_seeds AS s1 ON s1.season = g.season AND s1.team_id = g.team_id
LEFT JOIN team_seeds AS s2 ON s2.season = g.season AND s2.team_id = g.opponent_id
WHERE phase = 'regular'
