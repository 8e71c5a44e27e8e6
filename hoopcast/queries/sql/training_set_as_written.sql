-- uses: unfilled_features_as_written
SELECT
    phase, season, day_num, team1_id, team2_id, result, team1_seed, team2_seed,
    result_last, result_mean,
    coalesce(COLUMNS('^team._(pts|pie|ordinal)_.*'),
             avg(COLUMNS('^team._(pts|pie|ordinal)_.*')) OVER (PARTITION BY season)) AS "\0"
FROM unfilled_features_as_written
WHERE phase IS NOT NULL
