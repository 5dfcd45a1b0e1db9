-- uses: race_feature_table, classified_results
SELECT age, count(*) AS entries, count(DISTINCT f.driver_id) AS drivers, count(*) FILTER (actual > 0) AS podiums,
       podiums / entries AS podium_rate, avg(f.grid) FILTER (f.grid > 0) AS mean_grid
FROM race_feature_table f
JOIN classified_results USING (result_id)
GROUP BY age
