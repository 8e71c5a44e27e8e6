WITH finals AS (
    SELECT season, league_id, team_id, system_name, ordinal_rank::BIGINT AS place
    FROM team_rankings JOIN teams USING (team_id)
    WHERE system_name IS NOT NULL AND ordinal_rank IS NOT NULL AND league_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY season, team_id, system_name ORDER BY ranking_day_num DESC, ordinal_rank) = 1
)
SELECT season, league_id, a.system_name AS system_a, b.system_name AS system_b,
       count(*) AS shared_teams,
       count(*) FILTER (a.place = b.place) AS equal_ranks,
       avg(abs(a.place - b.place)) AS mean_rank_gap,
       CASE WHEN min(a.place) < max(a.place) AND min(b.place) < max(b.place)
            THEN corr(a.place, b.place) END AS correlation
FROM finals a JOIN finals b USING (season, league_id, team_id)
WHERE a.system_name < b.system_name
GROUP BY ALL
HAVING count(*) >= 2
