-- uses: forecasts_with_actual
WITH cells AS (
    SELECT *, unnest([0, 1, 2, 3]) AS predicted
    FROM (SELECT candidate_id, unnest([0, 1, 2, 3]) AS actual FROM forecasts_with_actual GROUP BY candidate_id)
), counted AS (
    SELECT candidate_id, actual, predicted, count(result_id) AS entries
    FROM cells
    LEFT JOIN forecasts_with_actual USING (candidate_id, actual, predicted)
    GROUP BY ALL
)
SELECT *,
       entries / nullif(sum(entries) OVER (PARTITION BY candidate_id, actual), 0) AS share_of_actual,
       entries / nullif(sum(entries) OVER (PARTITION BY candidate_id, predicted), 0) AS share_of_predicted
FROM counted
