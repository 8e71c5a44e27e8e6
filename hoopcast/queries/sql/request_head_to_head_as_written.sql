-- uses: parsed_requests legacy_sides
WITH pairs AS (
    SELECT team1_id, team2_id, count(*) AS games, avg(result) AS ever,
           first(result ORDER BY place) FILTER (season = 2017) AS last_season
    FROM legacy_sides
    WHERE season < 2018
    GROUP BY team1_id, team2_id
)
SELECT
    matchup_id, season, team1_id, team2_id, team1_seed, team2_seed, coalesce(games, 0) AS games,
    coalesce(ever, 0.5e0) AS result_mean, coalesce(last_season, ever, 0.5e0) AS result_last
FROM parsed_requests LEFT JOIN pairs USING (team1_id, team2_id)
WHERE is_valid
