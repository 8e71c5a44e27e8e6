-- uses: build_history team_seeds
SELECT h.* REPLACE (CASE WHEN result = 1 THEN team1_pf END AS team1_pf)
FROM build_history AS h
SEMI JOIN team_seeds AS s
    ON s.season = h.season AND s.team_id = if(result = 1, team2_id, team1_id) AND s.is_valid
