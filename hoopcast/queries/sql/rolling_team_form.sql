-- uses: game_metrics
SELECT
    phase, season, day_num, team_id, opponent_id, result,
    count(*) OVER recent AS recent_games,
    avg(result) OVER recent AS recent_win_rate,
    avg(pts) OVER recent AS recent_pts,
    avg(pie) OVER recent AS recent_pie
FROM game_metrics
WINDOW recent AS (PARTITION BY season, team_id ORDER BY day_num::BIGINT
                  RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING)
