-- uses: unfilled_features
SELECT
    matchup_id, season, team1_id, team2_id, team1_seed, team2_seed, result_last, result_mean,
    coalesce(COLUMNS('^team._(pts|pie|ordinal)_.*'),
             avg(COLUMNS('^team._(pts|pie|ordinal)_.*')) OVER (PARTITION BY season)) AS "\0"
FROM unfilled_features
WHERE phase IS NULL
