-- uses: game_metrics
SELECT phase, season, day_num, team_id, opponent_id, result, orp, drp, rp
FROM game_metrics
