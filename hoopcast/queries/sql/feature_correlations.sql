-- uses: training_set
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, * FROM training_set
),
cells AS (
    SELECT row_id, feature, value
    FROM numbered
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^result$|_(seed|last|mean|mean2|rank)$')))
)
SELECT
    a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS row_count,
    CASE WHEN max(a.value + 0 * b.value) - min(a.value + 0 * b.value) > 1e-9
          AND max(b.value + 0 * a.value) - min(b.value + 0 * a.value) > 1e-9
         THEN corr(a.value, b.value) END AS correlation
FROM cells AS a JOIN cells AS b ON a.row_id = b.row_id AND a.feature < b.feature
GROUP BY a.feature, b.feature
