-- uses: training_values
SELECT season, feature, count(*) AS row_count,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM training_values
GROUP BY season, feature
