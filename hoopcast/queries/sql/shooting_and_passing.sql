-- uses: game_metrics
SELECT phase, season, day_num, team_id, opponent_id, result, astr, tor, tsp, efgp, ftar
FROM game_metrics
