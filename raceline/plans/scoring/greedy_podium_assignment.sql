-- uses: finite_forecasts
WITH firsts AS (
    SELECT *, row_number() OVER (
        PARTITION BY candidate_id, race_id ORDER BY proba_1 DESC NULLS LAST, result_id) = 1 AS is_first
    FROM finite_forecasts
), seconds AS (
    SELECT *, row_number() OVER (
        PARTITION BY candidate_id, race_id ORDER BY is_first, proba_2 DESC NULLS LAST, result_id) = 1 AS is_second
    FROM firsts
), thirds AS (
    SELECT *, row_number() OVER (
        PARTITION BY candidate_id, race_id
        ORDER BY is_first OR is_second, proba_3 DESC NULLS LAST, result_id) = 1 AS is_third
    FROM seconds
)
SELECT candidate_id, result_id, race_id,
       CASE WHEN is_first THEN 1 WHEN is_second THEN 2 WHEN is_third THEN 3 ELSE 0 END AS predicted
FROM thirds
