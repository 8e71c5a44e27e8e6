-- uses: parsed_requests pair_history
SELECT
    matchup_id, season, team1_id, team2_id, team1_seed, team2_seed, coalesce(games, 0) AS games,
    coalesce(result_mean, 0.5e0) AS result_mean, coalesce(result_last, 0.5e0) AS result_last
FROM parsed_requests LEFT JOIN pair_history USING (season, team1_id, team2_id)
WHERE is_valid
