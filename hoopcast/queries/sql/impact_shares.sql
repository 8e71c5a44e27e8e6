-- uses: game_metrics
SELECT phase, season, day_num, team_id, opponent_id, result, pts, impact, pie
FROM game_metrics
