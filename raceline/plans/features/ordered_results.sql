-- uses: classified_results
SELECT *, row_number() OVER (ORDER BY season, race_name, race_id, result_id) AS row_no
FROM classified_results
JOIN races USING (race_id)
WHERE season >= 2006
