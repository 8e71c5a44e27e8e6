-- uses: legacy_sides
SELECT * EXCLUDE (place)
FROM legacy_sides
WHERE season <= 2017
QUALIFY row_number() OVER (PARTITION BY team1_id, team2_id ORDER BY place) = 1
