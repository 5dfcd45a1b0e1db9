-- uses: forecasts_with_actual
WITH classes AS (
    SELECT candidate_id, race_id, predicted AS class, avg((actual = predicted)::INT) AS share_right
    FROM forecasts_with_actual
    GROUP BY ALL
)
SELECT j.candidate_id, j.race_id, count(*) AS entries,
       count(*) FILTER (predicted > 0 AND predicted = actual) AS exact_hits,
       avg(coalesce(share_right, 0)) AS weighted_precision
FROM forecasts_with_actual j
LEFT JOIN classes c ON c.candidate_id = j.candidate_id AND c.race_id = j.race_id AND c.class = j.actual
GROUP BY j.candidate_id, j.race_id
