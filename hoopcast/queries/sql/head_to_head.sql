-- uses: game_sides
SELECT
    team_id AS team1_id, opponent_id AS team2_id,
    count(*) AS games, sum(result)::BIGINT AS wins, avg(result) AS result_mean,
    count(*) FILTER (season = 2017) AS last_games,
    coalesce(avg(result) FILTER (season = 2017), avg(result)) AS result_last
FROM game_sides
WHERE season BETWEEN 2003 AND 2017
GROUP BY team_id, opponent_id
