-- uses: ranking_system_summary
SELECT season, ranking_day_num, system_name, team_id, ordinal_rank
FROM team_rankings
WHERE system_name IN (SELECT system_name FROM ranking_system_summary WHERE is_full_field)
