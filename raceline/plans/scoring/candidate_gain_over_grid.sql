-- uses: race_weighted_precision, grid_order_races
SELECT candidate_id, count(*) AS races,
       count(*) FILTER (gain > 1e-9) AS better_races,
       count(*) FILTER (gain < -1e-9) AS worse_races,
       avg(gain) AS mean_gain,
       stddev_pop(gain) / sqrt(count(*)) AS standard_error
FROM (
    SELECT candidate_id, weighted_precision - grid_precision AS gain
    FROM race_weighted_precision
    JOIN grid_order_races USING (race_id)
)
GROUP BY candidate_id
