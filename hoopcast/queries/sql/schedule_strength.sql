-- uses: game_sides consensus_rank
WITH sides AS (
    SELECT season, team_id, opponent_id, result FROM game_sides WHERE phase = 'regular'
),
records AS (
    SELECT
        *,
        sum(1 - result) OVER opponent - sum(1 - result) OVER pair AS wins_elsewhere,
        count(*) OVER opponent - count(*) OVER pair AS games_elsewhere
    FROM sides
    WINDOW opponent AS (PARTITION BY season, opponent_id),
           pair AS (PARTITION BY season, opponent_id, team_id)
)
SELECT
    r.season, r.team_id, count(*) AS games, avg(result) AS win_rate,
    avg(wins_elsewhere / nullif(games_elsewhere, 0)) AS opponent_win_rate,
    avg(c.ordinal_rank) AS opponent_rank
FROM records AS r
LEFT JOIN consensus_rank AS c ON c.season = r.season AND c.team_id = r.opponent_id
GROUP BY r.season, r.team_id
