-- uses: game_sides
SELECT
    team_id AS team1_id, opponent_id AS team2_id,
    count(*) AS games, sum(result)::BIGINT AS wins, avg(result) AS result_mean,
    max(season) AS last_season, last(day_num ORDER BY season, day_num) AS last_day_num
FROM game_sides
WHERE season >= 2003
GROUP BY team_id, opponent_id
