-- uses: season_scores
SELECT candidate_id, series_id, season, scored_races, last_round, score FROM season_scores
