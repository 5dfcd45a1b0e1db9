-- uses: timed_qualifying
SELECT result_id, qualify_id, race_id, driver_id, constructor_id,
       count(qualify_id) OVER (PARTITION BY result_id) AS matches, q1_ms, q2_ms, q3_ms
FROM race_results
LEFT JOIN timed_qualifying USING (race_id, driver_id, constructor_id)
