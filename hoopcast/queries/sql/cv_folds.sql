-- uses: all_games
SELECT
    phase, season, day_num, w_team_id, l_team_id,
    (ntile(5) OVER (ORDER BY season, phase = 'regular', day_num, w_team_id, l_team_id) - 1)::INT
        AS fold
FROM all_games
WHERE season BETWEEN 2007 AND 2017
