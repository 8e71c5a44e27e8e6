-- uses: matchup_features_as_written
SELECT
    matchup_id, season, team1_id, team2_id,
    (COLUMNS('.*_(seed|last|mean|mean2|rank)$')
        - min(COLUMNS('.*_(seed|last|mean|mean2|rank)$')) OVER ())
    / (max(COLUMNS('.*_(seed|last|mean|mean2|rank)$')) OVER ()
        - min(COLUMNS('.*_(seed|last|mean|mean2|rank)$')) OVER () + 1e-14) AS "\0"
FROM matchup_features_as_written
