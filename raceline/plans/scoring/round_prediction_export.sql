-- uses: best_score_per_family, forecasts_with_actual, finite_forecasts
SELECT result_id, candidate_id, series_id, season, round_no, nullif(nullif(driver_code, ''), '\N') AS driver_code,
       actual, predicted, proba_1, proba_2, proba_3
FROM forecasts_with_actual
JOIN finite_forecasts USING (candidate_id, result_id, race_id)
JOIN races USING (race_id)
LEFT JOIN drivers USING (driver_id)
WHERE candidate_id IN (SELECT best_candidate_id FROM best_score_per_family WHERE is_winner)
