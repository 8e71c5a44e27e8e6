-- uses: parsed_requests pair_history
WITH wanted AS (
    SELECT DISTINCT season, team1_id, team2_id FROM parsed_requests WHERE is_valid
),
shared AS (
    SELECT w.*, a.result_mean AS rate1, b.result_mean AS rate2
    FROM wanted AS w
    JOIN pair_history AS a ON a.season = w.season AND a.team1_id = w.team1_id
    JOIN pair_history AS b
        ON b.season = w.season AND b.team1_id = w.team2_id AND b.team2_id = a.team2_id
    WHERE a.team2_id NOT IN (w.team1_id, w.team2_id)
)
SELECT season, team1_id, team2_id,
       count(rate1) AS opponents, avg(rate1) AS team1_rate, avg(rate2) AS team2_rate
FROM wanted LEFT JOIN shared USING (season, team1_id, team2_id)
GROUP BY season, team1_id, team2_id
