-- uses: legacy_sides
WITH kept AS (
    SELECT target::INT AS target, h.*
    FROM legacy_sides AS h JOIN range(2007, 2019) AS seasons (target) ON h.season < target
    QUALIFY row_number() OVER (PARTITION BY target, team1_id, team2_id ORDER BY place) = 1
),
roles AS (
    SELECT target, season, place, 1 AS team_role, team1_id AS team_id,
           team1_pts::DOUBLE AS pts, team1_pie AS pie
    FROM kept
    UNION ALL
    SELECT target, season, place, 2, team2_id, team2_pts, team2_pie FROM kept
)
SELECT
    target AS season, team_role, team_id,
    avg(pts) AS pts_mean,
    avg(pie) AS pie_mean,
    first(pts ORDER BY place) FILTER (r.season = target - 1) AS pts_last,
    first(pie ORDER BY place) FILTER (r.season = target - 1) AS pie_last,
    first(pts ORDER BY place) FILTER (r.season >= target - 2) AS pts_mean2,
    first(pie ORDER BY place) FILTER (r.season >= target - 2) AS pie_mean2
FROM roles AS r
GROUP BY target, team_role, team_id
