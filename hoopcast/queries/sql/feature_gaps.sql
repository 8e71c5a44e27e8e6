-- uses: unfilled_features
SELECT season, feature, count(*) AS row_count, count(*) - count(value) AS missing_rows,
       avg(value) AS fill_value
FROM (SELECT * FROM unfilled_features WHERE phase IS NOT NULL AND season >= 2007)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^team._(pts|pie|ordinal)_.*')))
GROUP BY season, feature
