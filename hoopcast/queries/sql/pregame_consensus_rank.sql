-- uses: all_games full_field_rankings
WITH known AS (
    SELECT d.season, d.day_num, d.team_id, avg(ordinal_rank) AS mean, count(ordinal_rank) AS ranks
    FROM (SELECT season, day_num, w_team_id AS team_id FROM all_games
          UNION SELECT season, day_num, l_team_id FROM all_games) AS d
    JOIN full_field_rankings AS r
        ON r.season = d.season AND r.team_id = d.team_id AND r.ranking_day_num < d.day_num
    GROUP BY d.season, d.day_num, d.team_id
)
SELECT
    phase, g.season, g.day_num, w_team_id, l_team_id, w.mean AS w_rank, l.mean AS l_rank,
    coalesce(w.ranks, 0) AS w_rank_rows, coalesce(l.ranks, 0) AS l_rank_rows
FROM all_games AS g
LEFT JOIN known AS w ON w.season = g.season AND w.day_num = g.day_num AND w.team_id = w_team_id
LEFT JOIN known AS l ON l.season = g.season AND l.day_num = g.day_num AND l.team_id = l_team_id
