-- uses: game_sides team_seeds
SELECT
    phase, g.season, day_num, g.team_id AS team1_id, opponent_id AS team2_id, result,
    coalesce(s1.seed, 8) AS team1_seed, coalesce(s2.seed, 8) AS team2_seed,
    own.score AS team1_score, opp.score AS team2_score,
    CASE WHEN result = 1 THEN w_loc END AS team1_loc,
    CASE WHEN result = 0 THEN w_loc END AS team2_loc,
    num_ot,
    own.fgm AS team1_fgm, own.fga AS team1_fga, own.fgm3 AS team1_fgm3, own.fga3 AS team1_fga3,
    own.ftm AS team1_ftm, own.fta AS team1_fta, own.orb AS team1_or, own.drb AS team1_dr,
    own.ast AS team1_ast, own.tov AS team1_to, own.stl AS team1_stl, own.blk AS team1_blk,
    own.pf AS team1_pf,
    opp.fgm AS team2_fgm, opp.fga AS team2_fga, opp.fgm3 AS team2_fgm3, opp.fga3 AS team2_fga3,
    opp.ftm AS team2_ftm, opp.fta AS team2_fta, opp.orb AS team2_or, opp.drb AS team2_dr,
    opp.ast AS team2_ast, opp.tov AS team2_to, opp.stl AS team2_stl, opp.blk AS team2_blk,
    opp.pf AS team2_pf
FROM game_sides AS g
LEFT JOIN team_seeds AS s1 ON s1.season = g.season AND s1.team_id = g.team_id
LEFT JOIN team_seeds AS s2 ON s2.season = g.season AND s2.team_id = g.opponent_id
