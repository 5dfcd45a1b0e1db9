-- uses: finite_forecasts, classified_results
WITH claims AS (
    SELECT candidate_id, actual, unnest([1, 2, 3]) AS place, unnest([proba_1, proba_2, proba_3]) AS chance
    FROM finite_forecasts
    JOIN classified_results USING (result_id)
)
SELECT candidate_id, place, least(floor(chance * 10), 9)::INT AS bin, count(*) AS cases,
       avg(chance) AS mean_probability, avg((actual = place)::INT) AS observed_rate,
       avg((chance - (actual = place)::INT) ** 2) AS brier
FROM claims
WHERE chance BETWEEN 0 AND 1
GROUP BY ALL
