-- uses: matchup_features matchup_features_as_written
WITH corrected AS (
    SELECT matchup_id, feature, value
    FROM (SELECT * FROM matchup_features WHERE season = 2018)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('_(seed|last|mean|mean2|rank)$')))
),
legacy AS (
    SELECT matchup_id, feature, max(value) AS legacy_value
    FROM matchup_features_as_written
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('_(seed|last|mean|mean2|rank)$')))
    GROUP BY matchup_id, feature
)
SELECT
    feature, count(value - legacy_value) AS compared_rows,
    count(*) FILTER (abs(value - legacy_value) > 1e-9) AS changed_rows,
    avg(abs(value - legacy_value)) AS mean_abs_diff, max(abs(value - legacy_value)) AS max_abs_diff
FROM corrected JOIN legacy USING (matchup_id, feature)
GROUP BY feature
