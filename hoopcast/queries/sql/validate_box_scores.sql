-- uses: game_sides
WITH sides AS (
    SELECT
        phase, season, day_num,
        if(result = 1, team_id, opponent_id) AS w_team_id,
        if(result = 1, opponent_id, team_id) AS l_team_id,
        result, own, opp,
        [own.score, own.fgm, own.fga, own.fgm3, own.fga3, own.ftm, own.fta, own.orb, own.drb,
         own.ast, own.tov, own.stl, own.blk, own.pf] AS numbers,
        count(*) OVER (PARTITION BY phase, season, day_num, team_id, opponent_id, result) AS copies
    FROM game_sides
),
verdicts AS (
    SELECT
        phase, season, day_num, w_team_id, l_team_id,
        unnest([
            if(list_count(numbers) < 14, 'missing_value', NULL),
            if(list_min(numbers) < 0, 'negative_value', NULL),
            if(own.fgm > own.fga OR own.fgm3 > own.fga3 OR own.ftm > own.fta,
               'made_over_attempted', NULL),
            if(own.fga = 0, 'no_attempts', NULL),
            if(own.score <> 2::BIGINT * own.fgm + own.fgm3 + own.ftm, 'score_mismatch', NULL),
            if(result = 1 AND own.score <= opp.score, 'winner_not_ahead', NULL),
            if(copies > 1, 'repeated', NULL)
        ]) AS rule_name,
        copies
    FROM sides
)
SELECT DISTINCT * FROM verdicts WHERE rule_name IS NOT NULL
