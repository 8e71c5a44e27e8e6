-- uses: game_metrics
SELECT
    season, coalesce(phase, 'all') AS phase, count(*) // 2 AS games,
    avg(pts) AS pts, avg(pos) AS pos, avg(off_rtg) AS off_rtg, avg(efgp) AS efgp, avg(tor) AS tor
FROM game_metrics
GROUP BY GROUPING SETS ((season, phase), (season))
