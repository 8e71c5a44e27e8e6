-- uses: full_field_rankings
WITH finals AS (
    SELECT * FROM full_field_rankings
    WHERE ordinal_rank IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY season, team_id, system_name ORDER BY ranking_day_num DESC, ordinal_rank) = 1
)
SELECT season, team_id, count(*) AS systems, min(ordinal_rank) AS best_rank,
       max(ordinal_rank) AS worst_rank, median(ordinal_rank::DOUBLE) AS median_rank
FROM finals
GROUP BY season, team_id
