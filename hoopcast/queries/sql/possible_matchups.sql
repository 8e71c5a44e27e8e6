WITH entrants AS (
    SELECT DISTINCT season, league_id, team_id FROM tourney_entries JOIN teams USING (team_id)
)
SELECT
    season, league_id, a.team_id AS team1_id, b.team_id AS team2_id,
    season || '_' || a.team_id || '_' || b.team_id AS matchup_id
FROM entrants AS a JOIN entrants AS b USING (season, league_id)
WHERE a.team_id < b.team_id
