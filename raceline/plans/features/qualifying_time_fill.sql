-- uses: ordered_results, first_qualifying
WITH traced AS (
    SELECT *, max(CASE WHEN q1_ms IS NOT NULL THEN row_no END) OVER (ORDER BY row_no) AS source_row
    FROM ordered_results
    LEFT JOIN first_qualifying USING (race_id, driver_id, constructor_id)
)
SELECT e.result_id, e.race_id, s.q1_ms, coalesce(e.q2_ms, s.q1_ms) AS q2_ms, coalesce(e.q3_ms, s.q1_ms) AS q3_ms,
       s.result_id AS source_result_id, s.race_id <> e.race_id AS crossed_race
FROM traced e
LEFT JOIN traced s ON s.row_no = e.source_row
