SELECT DISTINCT
    season, team_id, bracket_code,
    coalesce(regexp_full_match(substring(bracket_code, 2, 2), '[0-9][0-9]'), false) AS is_valid,
    CASE WHEN is_valid THEN substring(bracket_code, 1, 1) END AS region_code,
    CASE WHEN is_valid THEN try_cast(substring(bracket_code, 2, 2) AS INT) END AS seed,
    CASE WHEN is_valid THEN substring(bracket_code, 4) END AS suffix
FROM tourney_entries
