-- uses: game_sides team_seeds consensus_rank
WITH debuts AS (
    SELECT team_id, min(season) AS debut FROM game_sides WHERE season >= 2003 GROUP BY team_id
)
SELECT
    season,
    count(*) FILTER (result = 0) AS game_rows,
    count(*) FILTER (result = 0 AND seed IS NULL) AS lost_by_unseeded,
    count(DISTINCT team_id) AS team_count,
    count(DISTINCT team_id) FILTER (seed IS NULL) AS unseeded_teams,
    count(DISTINCT team_id) FILTER (ordinal_rank IS NULL) AS unranked_teams,
    count(DISTINCT team_id) FILTER (debut IS NULL OR debut >= season) AS new_teams
FROM game_sides
LEFT JOIN team_seeds USING (season, team_id)
LEFT JOIN consensus_rank USING (season, team_id)
LEFT JOIN debuts USING (team_id)
GROUP BY season
