-- uses: game_metrics
WITH means AS (
    SELECT season, team_id, count(*) AS games, avg(net_rtg) AS net_rtg
    FROM game_metrics
    WHERE net_rtg IS NOT NULL
    GROUP BY season, team_id
)
SELECT
    season, league_id,
    row_number() OVER (
        PARTITION BY season, league_id ORDER BY round(net_rtg, 6) DESC, team_id)::INT AS place,
    team_id, team_name, games, net_rtg
FROM means JOIN teams USING (team_id)
WHERE league_id IS NOT NULL
QUALIFY place <= 10
