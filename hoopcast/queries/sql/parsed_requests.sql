-- uses: team_seeds
WITH pieces AS (
    SELECT
        matchup_id,
        trim(split_part(matchup_id, '_', 1), ' ') AS a,
        trim(split_part(matchup_id, '_', 2), ' ') AS b,
        trim(split_part(matchup_id, '_', 3), ' ') AS c,
        coalesce(regexp_full_match(a, '[0-9]{1,9}') AND regexp_full_match(b, '[0-9]{1,18}')
                 AND regexp_full_match(c, '[0-9]{1,18}'), false) AS is_valid,
        CASE WHEN is_valid THEN try_cast(a AS INT) END AS season,
        CASE WHEN is_valid THEN try_cast(b AS BIGINT) END AS team1_id,
        CASE WHEN is_valid THEN try_cast(c AS BIGINT) END AS team2_id
    FROM matchup_requests
)
SELECT
    matchup_id, p.is_valid, p.season, team1_id, team2_id,
    CASE WHEN p.is_valid THEN coalesce(s1.seed, 8) END AS team1_seed,
    CASE WHEN p.is_valid THEN coalesce(s2.seed, 8) END AS team2_seed
FROM pieces AS p
LEFT JOIN team_seeds AS s1 ON s1.season = p.season AND s1.team_id = p.team1_id
LEFT JOIN team_seeds AS s2 ON s2.season = p.season AND s2.team_id = p.team2_id
