-- uses: ordered_results
SELECT result_id, row_no, season, race_name, race_id, driver_id, grid, raw_position FROM ordered_results
