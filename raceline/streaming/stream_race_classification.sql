-- uses: fills_within_race, classified_results
SELECT result_id, race_id, final_position, raw_position IS NULL AS filled,
       CASE WHEN final_position > 3 THEN 0 ELSE final_position END AS label
FROM fills_within_race
JOIN classified_results USING (result_id, race_id)
