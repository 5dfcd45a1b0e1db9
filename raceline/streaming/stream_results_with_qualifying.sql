-- uses: first_qualifying
SELECT result_id, race_id, driver_id, constructor_id, grid, qualify_id, q1_ms, q2_ms, q3_ms
FROM race_results
LEFT JOIN first_qualifying USING (race_id, driver_id, constructor_id)
