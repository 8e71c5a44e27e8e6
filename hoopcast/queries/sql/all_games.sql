-- The games of both phases.
SELECT 'regular' AS phase, * FROM regular_games
UNION ALL BY NAME
SELECT 'tourney' AS phase, * FROM tourney_games
