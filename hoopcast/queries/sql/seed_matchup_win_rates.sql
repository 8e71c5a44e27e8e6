-- uses: game_sides team_seeds
SELECT s1.seed AS team1_seed, s2.seed AS team2_seed,
       count(*) AS games, sum(result)::BIGINT AS wins, avg(result) AS win_rate
FROM game_sides AS g
JOIN team_seeds AS s1 ON s1.season = g.season AND s1.team_id = g.team_id AND s1.is_valid
JOIN team_seeds AS s2 ON s2.season = g.season AND s2.team_id = g.opponent_id AND s2.is_valid
WHERE phase = 'tourney' AND g.season BETWEEN 2003 AND 2017
GROUP BY s1.seed, s2.seed
