-- Each game once per team, with the team's own counts and the opponent's.
-- uses: all_games
WITH boxes AS (
    SELECT
        *,
        {fgm: w_fgm, fga: w_fga, fgm3: w_fgm3, fga3: w_fga3, ftm: w_ftm, fta: w_fta, orb: w_or,
         drb: w_dr, ast: w_ast, tov: w_to, stl: w_stl, blk: w_blk, pf: w_pf, score: w_score} AS w,
        {fgm: l_fgm, fga: l_fga, fgm3: l_fgm3, fga3: l_fga3, ftm: l_ftm, fta: l_fta, orb: l_or,
         drb: l_dr, ast: l_ast, tov: l_to, stl: l_stl, blk: l_blk, pf: l_pf, score: l_score} AS l
    FROM all_games
)
SELECT phase, season, day_num, w_team_id AS team_id, l_team_id AS opponent_id, 1e0 AS result,
       w AS own, l AS opp, w_loc, num_ot
FROM boxes
UNION ALL
SELECT phase, season, day_num, l_team_id, w_team_id, 0e0, l, w, w_loc, num_ot
FROM boxes
