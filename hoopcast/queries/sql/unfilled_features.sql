-- The features of all games and valid requests, before gaps are filled. Requests have no phase.
-- uses: build_history parsed_requests pair_history team_history consensus_rank
WITH matchups AS (
    SELECT phase, season, day_num, team1_id, team2_id, result, team1_seed, team2_seed
    FROM build_history
    WHERE season BETWEEN 2004 AND 2017
    UNION ALL BY NAME
    SELECT * EXCLUDE (is_valid) FROM parsed_requests WHERE is_valid
)
SELECT
    m.matchup_id, m.phase, m.season, m.day_num, m.team1_id, m.team2_id, m.result,
    m.team1_seed, m.team2_seed,
    coalesce(p.result_last, 0.5e0) AS result_last, coalesce(p.result_mean, 0.5e0) AS result_mean,
    f1.pts_mean AS team1_pts_mean, f1.pie_mean AS team1_pie_mean,
    f1.pts_last AS team1_pts_last, f1.pie_last AS team1_pie_last,
    f1.pts_mean2 AS team1_pts_mean2, f1.pie_mean2 AS team1_pie_mean2,
    r1.ordinal_rank AS team1_ordinal_rank,
    f2.pts_mean AS team2_pts_mean, f2.pie_mean AS team2_pie_mean,
    f2.pts_last AS team2_pts_last, f2.pie_last AS team2_pie_last,
    f2.pts_mean2 AS team2_pts_mean2, f2.pie_mean2 AS team2_pie_mean2,
    r2.ordinal_rank AS team2_ordinal_rank
FROM matchups AS m
LEFT JOIN pair_history AS p
    ON p.season = m.season AND p.team1_id = m.team1_id AND p.team2_id = m.team2_id
LEFT JOIN team_history AS f1 ON f1.season = m.season AND f1.team_id = m.team1_id
LEFT JOIN team_history AS f2 ON f2.season = m.season AND f2.team_id = m.team2_id
LEFT JOIN consensus_rank AS r1 ON r1.season = m.season AND r1.team_id = m.team1_id
LEFT JOIN consensus_rank AS r2 ON r2.season = m.season AND r2.team_id = m.team2_id
