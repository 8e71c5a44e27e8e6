-- The legacy features of the training games and valid requests, before gaps are filled.
-- uses: build_history_as_written parsed_requests legacy_sides team_form_as_written consensus_rank
WITH matchups AS (
    SELECT phase, season, day_num, team1_id, team2_id, result, team1_seed, team2_seed,
           season AS target
    FROM build_history_as_written
    WHERE season BETWEEN 2007 AND 2017
    UNION ALL BY NAME
    SELECT * EXCLUDE (is_valid), 2018 AS target FROM parsed_requests WHERE is_valid
),
pairs AS (
    SELECT target, team1_id, team2_id, avg(result) AS result_mean,
           first(result ORDER BY place) FILTER (season = target - 1) AS result_last
    FROM legacy_sides JOIN range(2007, 2019) AS seasons (target) ON season < target
    GROUP BY target, team1_id, team2_id
),
profiles AS (
    SELECT * FROM team_form_as_written LEFT JOIN consensus_rank USING (season, team_id)
)
SELECT
    m.matchup_id, m.phase, m.season, m.day_num, m.team1_id, m.team2_id, m.result,
    m.team1_seed, m.team2_seed,
    coalesce(p.result_last, p.result_mean, 0.5e0) AS result_last,
    coalesce(p.result_mean, 0.5e0) AS result_mean,
    f1.pts_mean AS team1_pts_mean, f1.pie_mean AS team1_pie_mean,
    f1.pts_last AS team1_pts_last, f1.pie_last AS team1_pie_last,
    f1.pts_mean2 AS team1_pts_mean2, f1.pie_mean2 AS team1_pie_mean2,
    f1.ordinal_rank AS team1_ordinal_rank,
    f2.pts_mean AS team2_pts_mean, f2.pie_mean AS team2_pie_mean,
    f2.pts_last AS team2_pts_last, f2.pie_last AS team2_pie_last,
    f2.pts_mean2 AS team2_pts_mean2, f2.pie_mean2 AS team2_pie_mean2,
    f2.ordinal_rank AS team2_ordinal_rank
FROM matchups AS m
LEFT JOIN pairs AS p ON p.target = m.target AND p.team1_id = m.team1_id AND p.team2_id = m.team2_id
LEFT JOIN profiles AS f1 ON f1.season = m.target AND f1.team_id = m.team1_id AND f1.team_role = 1
LEFT JOIN profiles AS f2 ON f2.season = m.target AND f2.team_id = m.team2_id AND f2.team_role = 2
