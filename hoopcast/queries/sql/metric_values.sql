-- The 14 metrics of each team in each game, one per row.
-- uses: game_metrics
SELECT
    phase, season, day_num, team_id, opponent_id, result,
    unnest(['pts', 'pos', 'off_rtg', 'def_rtg', 'net_rtg', 'astr', 'tor', 'tsp', 'efgp', 'ftar',
            'orp', 'drp', 'rp', 'pie']) AS metric,
    unnest([pts, pos, off_rtg, def_rtg, net_rtg, astr, tor, tsp, efgp, ftar,
            orp, drp, rp, pie]) AS value
FROM game_metrics
