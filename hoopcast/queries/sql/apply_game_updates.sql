-- uses: all_games
WITH deciding AS (
    SELECT * FROM game_updates
    QUALIFY row_number() OVER (PARTITION BY phase, season, day_num, w_team_id, l_team_id
                               ORDER BY issued_at DESC, update_id DESC) = 1
)
SELECT DISTINCT *, NULL::BIGINT AS update_id
FROM all_games ANTI JOIN deciding USING (phase, season, day_num, w_team_id, l_team_id)
UNION ALL BY NAME
SELECT * EXCLUDE (issued_at, received_at, is_void) FROM deciding WHERE NOT is_void
