SELECT
    system_name, count(*) AS row_count, min(season) AS first_season, max(season) AS last_season,
    max(ordinal_rank) AS max_rank, coalesce(max(ordinal_rank) = 351, false) AS is_full_field
FROM team_rankings
WHERE system_name IS NOT NULL
GROUP BY system_name
