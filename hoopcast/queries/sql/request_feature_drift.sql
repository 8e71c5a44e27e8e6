-- uses: training_values matchup_features
WITH training AS (
    SELECT feature, avg(value) AS train_mean, min(value) AS low, max(value) AS high
    FROM training_values
    GROUP BY feature
),
requested AS (
    SELECT feature, value
    FROM matchup_features
    UNPIVOT (value FOR feature IN (COLUMNS('_(seed|last|mean|mean2|rank)$')))
)
SELECT
    feature, train_mean,
    avg(value) AS request_mean, min(value) AS request_min, max(value) AS request_max,
    count(*) FILTER (value < low - 1e-9 OR value > high + 1e-9) AS outside_rows
FROM training LEFT JOIN requested USING (feature)
GROUP BY feature, train_mean
