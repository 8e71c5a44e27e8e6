-- uses: apply_game_updates
WITH games AS (
    SELECT
        *,
        2::BIGINT * w_fgm + w_fgm3 + w_ftm AS w_pts,
        2::BIGINT * l_fgm + l_fgm3 + l_ftm AS l_pts,
        w_pts + w_fgm + w_ftm - w_fga - w_fta + w_dr + 0.5e0 * w_or + w_ast + w_stl
            + 0.5e0 * w_blk - w_pf - w_to AS w_impact,
        l_pts + l_fgm + l_ftm - l_fga - l_fta + l_dr + 0.5e0 * l_or + l_ast + l_stl
            + 0.5e0 * l_blk - l_pf - l_to AS l_impact,
        nullif(w_impact + l_impact, 0) AS total_impact
    FROM apply_game_updates
),
sides AS (
    SELECT season, w_team_id AS team_id, 1 AS won, w_pts AS pts, w_impact / total_impact AS pie
    FROM games
    UNION ALL
    SELECT season, l_team_id, 0, l_pts, l_impact / total_impact FROM games
)
SELECT season, team_id, count(*) AS games, sum(won)::BIGINT AS wins,
       avg(pts) AS pts_mean, avg(pie) AS pie_mean
FROM sides
GROUP BY season, team_id
