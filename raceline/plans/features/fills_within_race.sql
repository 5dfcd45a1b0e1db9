-- uses: classified_results, first_qualifying
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY race_id ORDER BY result_id) AS row_no
    FROM classified_results
    LEFT JOIN first_qualifying USING (race_id, driver_id, constructor_id)
), carried AS (
    SELECT *, (row_no + last_value(raw_position - row_no IGNORE NULLS) OVER so_far)::INT AS final_position,
           last_value(q1_ms IGNORE NULLS) OVER so_far AS first_lap
    FROM numbered
    WINDOW so_far AS (PARTITION BY race_id ORDER BY result_id)
)
SELECT result_id, race_id, final_position, first_lap AS q1_ms,
       coalesce(q2_ms, first_lap) AS q2_ms, coalesce(q3_ms, first_lap) AS q3_ms
FROM carried
