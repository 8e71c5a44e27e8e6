WITH games AS (
    SELECT season, day_num, w_team_id, l_team_id, count(*) AS copies FROM tourney_games GROUP BY ALL
),
latest AS (
    SELECT d.season, d.day_num, d.team_id, system_name, ordinal_rank
    FROM (SELECT season, day_num, w_team_id AS team_id FROM games
          UNION SELECT season, day_num, l_team_id FROM games) AS d
    JOIN team_rankings AS r
        ON r.season = d.season AND r.team_id = d.team_id AND r.ranking_day_num < d.day_num
    WHERE ordinal_rank IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY d.season, d.day_num, d.team_id, system_name
                               ORDER BY ranking_day_num DESC, ordinal_rank) = 1
)
SELECT
    w.system_name,
    sum(copies)::BIGINT AS games,
    sum(if(w.ordinal_rank < l.ordinal_rank, copies, 0))::BIGINT AS correct,
    sum(if(w.ordinal_rank = l.ordinal_rank, copies, 0))::BIGINT AS tied,
    (correct + tied / 2) / sum(copies) AS accuracy
FROM games AS g
JOIN latest AS w ON w.season = g.season AND w.day_num = g.day_num AND w.team_id = w_team_id
JOIN latest AS l ON l.season = g.season AND l.day_num = g.day_num AND l.team_id = l_team_id
    AND l.system_name = w.system_name
GROUP BY w.system_name
