-- uses: season_scores
WITH topped AS (
    SELECT *, max(score) OVER (PARTITION BY series_id, season) - score <= 1e-9 AS is_top
    FROM season_scores
    WHERE score IS NOT NULL
), winners AS (
    SELECT series_id, season, min(candidate_id) FILTER (is_top) AS candidate_id,
           count(*) FILTER (is_top) AS tied_candidates, max(score) FILTER (NOT is_top) AS runner_up_score
    FROM topped
    GROUP BY series_id, season
)
SELECT series_id, season, candidate_id, model_family, params, score, tied_candidates, runner_up_score
FROM winners
JOIN topped USING (series_id, season, candidate_id)
LEFT JOIN candidates USING (candidate_id)
