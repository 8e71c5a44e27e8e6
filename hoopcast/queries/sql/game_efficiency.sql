-- uses: game_metrics
SELECT phase, season, day_num, team_id, opponent_id, result,
       pts, side_pos, pos, off_rtg, def_rtg, net_rtg
FROM game_metrics
