-- uses: team_history
SELECT * FROM team_history WHERE season BETWEEN 2007 AND 2018
