-- uses: training_values
SELECT feature, min(value) AS min_value, max(value) AS max_value
FROM training_values
GROUP BY feature
