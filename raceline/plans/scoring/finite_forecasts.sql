SELECT DISTINCT candidate_id, result_id, race_id,
       CASE WHEN isfinite(proba_1) THEN proba_1 END AS proba_1,
       CASE WHEN isfinite(proba_2) THEN proba_2 END AS proba_2,
       CASE WHEN isfinite(proba_3) THEN proba_3 END AS proba_3
FROM forecasts
