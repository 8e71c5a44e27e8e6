-- History under the legacy rules, with both teams' metrics and each row's place in their order.
-- uses: game_metrics team_seeds
SELECT
    g.team_id AS team1_id, opponent_id AS team2_id, phase, g.season, day_num, result,
    pts AS team1_pts, opp_pts AS team2_pts,
    CASE WHEN result = 1 THEN pie END AS team1_pie,
    CASE WHEN result = 1 THEN opp_pie END AS team2_pie,
    row_number() OVER (
        ORDER BY phase = 'regular', result DESC, g.season, day_num, g.team_id, opponent_id) AS place
FROM game_metrics AS g
SEMI JOIN team_seeds AS s
    ON s.season = g.season AND s.team_id = if(result = 1, opponent_id, g.team_id) AND s.is_valid
WHERE g.season >= 2003
