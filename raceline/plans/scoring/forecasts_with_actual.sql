-- uses: greedy_podium_assignment, classified_results
SELECT p.*, actual, driver_id FROM greedy_podium_assignment p JOIN classified_results USING (result_id)
