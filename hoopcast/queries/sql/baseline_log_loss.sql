-- uses: build_history
WITH chances AS (
    SELECT
        season, result,
        0.5e0 AS even,
        (SELECT (coalesce(sum(h.result), 0) + 1) / (count(*) + 2)
         FROM build_history AS h
         WHERE h.season >= 2003 AND h.season < t.season
           AND h.team1_id = t.team1_id AND h.team2_id = t.team2_id) AS head_to_head,
        (SELECT (coalesce(sum(h.result), 0) + 1) / (count(*) + 2)
         FROM build_history AS h
         WHERE h.season >= 2003 AND h.season < t.season AND h.phase = 'tourney'
           AND h.team1_seed = t.team1_seed AND h.team2_seed = t.team2_seed) AS seed_pair
    FROM build_history AS t
    WHERE phase = 'tourney' AND season BETWEEN 2004 AND 2017
)
SELECT season, baseline, count(*) AS test_rows,
       avg(-ln(greatest(if(result = 1, chance, 1 - chance), 1e-15))) AS log_loss
FROM chances UNPIVOT (chance FOR baseline IN (even, head_to_head, seed_pair))
GROUP BY season, baseline
