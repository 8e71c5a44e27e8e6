-- uses: game_sides
SELECT
    g.phase, g.season, g.day_num, g.team_id, g.opponent_id, g.result,
    p.phase AS last_phase, p.day_num AS last_day_num, p.result AS last_result
FROM game_sides AS g
LEFT JOIN game_sides AS p
    ON p.season = g.season::BIGINT - 1 AND p.team_id = g.team_id AND p.opponent_id = g.opponent_id
