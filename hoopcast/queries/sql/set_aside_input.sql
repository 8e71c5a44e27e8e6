-- uses: team_seeds parsed_requests
SELECT 'tourney_entries' AS table_name,
       concat(season, ',', team_id, ',', e.bracket_code) AS line_text, 'bad_code' AS reason
FROM tourney_entries AS e JOIN team_seeds USING (season, team_id)
WHERE NOT is_valid
UNION ALL
SELECT 'matchup_requests', coalesce(matchup_id, ''), 'bad_code'
FROM parsed_requests
WHERE NOT is_valid
