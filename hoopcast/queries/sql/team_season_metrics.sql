-- uses: game_metrics
SELECT
    season, team_id, count(*) AS games, sum(result)::BIGINT AS wins,
    avg(pts) AS pts, avg(pos) AS pos, avg(off_rtg) AS off_rtg, avg(def_rtg) AS def_rtg,
    avg(net_rtg) AS net_rtg, avg(astr) AS astr, avg(tor) AS tor, avg(tsp) AS tsp,
    avg(efgp) AS efgp, avg(ftar) AS ftar, avg(orp) AS orp, avg(drp) AS drp, avg(rp) AS rp,
    avg(pie) AS pie
FROM game_metrics
GROUP BY season, team_id
