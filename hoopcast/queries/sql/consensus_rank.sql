-- uses: full_field_rankings
SELECT season, team_id, avg(ordinal_rank) AS ordinal_rank, count(*) AS rank_rows,
       count(DISTINCT system_name) AS systems
FROM full_field_rankings
WHERE ordinal_rank IS NOT NULL
GROUP BY season, team_id
