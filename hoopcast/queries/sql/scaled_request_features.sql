-- uses: training_set matchup_features
SELECT
    matchup_id, season, team1_id, team2_id,
    (COLUMNS('.*_(seed|last|mean|mean2|rank)$')
        - min(COLUMNS('.*_(seed|last|mean|mean2|rank)$')) FILTER (phase IS NOT NULL) OVER ())
    / (max(COLUMNS('.*_(seed|last|mean|mean2|rank)$')) FILTER (phase IS NOT NULL) OVER ()
        - min(COLUMNS('.*_(seed|last|mean|mean2|rank)$')) FILTER (phase IS NOT NULL) OVER ()
        + 1e-14) AS "\0"
FROM (SELECT * FROM matchup_features UNION ALL BY NAME SELECT * FROM training_set)
QUALIFY phase IS NULL
