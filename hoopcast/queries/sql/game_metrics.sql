-- Every box-score metric of each team in each game.
-- uses: game_sides
WITH parts AS (
    SELECT
        *,
        2::BIGINT * own.fgm + own.fgm3 + own.ftm AS pts,
        2::BIGINT * opp.fgm + opp.fgm3 + opp.ftm AS opp_pts,
        0.96e0 * (own.fga::BIGINT + own.tov + 0.44e0 * own.fta - own.orb) AS side_pos,
        0.96e0 * (opp.fga::BIGINT + opp.tov + 0.44e0 * opp.fta - opp.orb) AS opp_side_pos,
        (side_pos + opp_side_pos) / 2 AS pos,
        own.fga + 0.44e0 * own.fta + own.ast + own.tov AS used,
        pts + own.fgm + own.ftm - own.fga - own.fta + own.drb + 0.5e0 * own.orb + own.ast
            + own.stl + 0.5e0 * own.blk - own.pf - own.tov AS impact,
        opp_pts + opp.fgm + opp.ftm - opp.fga - opp.fta + opp.drb + 0.5e0 * opp.orb + opp.ast
            + opp.stl + 0.5e0 * opp.blk - opp.pf - opp.tov AS opp_impact
    FROM game_sides
)
SELECT
    phase, season, day_num, team_id, opponent_id, result, pts, opp_pts, side_pos, pos, impact,
    100 * pts / nullif(pos, 0) AS off_rtg,
    100 * opp_pts / nullif(pos, 0) AS def_rtg,
    off_rtg - def_rtg AS net_rtg,
    100e0 * own.ast / nullif(used, 0) AS astr,
    100e0 * own.tov / nullif(used, 0) AS tor,
    100 * pts / nullif(2 * (own.fga + 0.44e0 * own.fta), 0) AS tsp,
    (own.fgm + 0.5e0 * own.fgm3) / nullif(own.fga, 0) AS efgp,
    own.fta / nullif(own.fga, 0) AS ftar,
    own.orb / nullif(own.orb::BIGINT + opp.drb, 0) AS orp,
    own.drb / nullif(own.drb::BIGINT + opp.orb, 0) AS drp,
    (own.orb::BIGINT + own.drb) / nullif(own.orb::BIGINT + own.drb + opp.orb + opp.drb, 0) AS rp,
    impact / nullif(impact + opp_impact, 0) AS pie,
    opp_impact / nullif(impact + opp_impact, 0) AS opp_pie
FROM parts
