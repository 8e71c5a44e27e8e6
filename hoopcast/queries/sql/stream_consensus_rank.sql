-- uses: consensus_rank
SELECT season, team_id, ordinal_rank, rank_rows FROM consensus_rank
