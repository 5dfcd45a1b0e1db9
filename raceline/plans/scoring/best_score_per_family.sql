-- uses: season_scores
WITH overall AS (
    SELECT candidate_id, model_family, params, sum(precision_sum) / sum(last_round) AS overall_score
    FROM season_scores
    JOIN candidates USING (candidate_id)
    GROUP BY candidate_id, model_family, params
    HAVING sum(last_round) > 0
), topped AS (
    SELECT *, count(*) OVER (PARTITION BY model_family) AS scored_candidates
    FROM overall
    QUALIFY max(overall_score) OVER (PARTITION BY model_family) - overall_score <= 1e-9
), bests AS (
    SELECT model_family, scored_candidates, candidate_id AS best_candidate_id, params, overall_score AS best_score
    FROM topped
    QUALIFY candidate_id = min(candidate_id) OVER (PARTITION BY model_family)
)
SELECT *, best_candidate_id = (
           SELECT min(best_candidate_id) FROM bests WHERE (SELECT max(best_score) FROM bests) - best_score <= 1e-9
       ) AS is_winner
FROM bests
