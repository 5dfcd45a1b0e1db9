-- uses: ordered_results
WITH traced AS (
    SELECT *, row_no - count(raw_position) OVER so_far AS missing_so_far,
           max(CASE WHEN raw_position IS NOT NULL THEN row_no END) OVER so_far AS source_row
    FROM ordered_results
    WINDOW so_far AS (ORDER BY row_no)
)
SELECT e.result_id, e.race_id, e.raw_position, missing_so_far, e.row_no - coalesce(source_row, 0) AS run_index,
       s.result_id AS source_result_id, (s.raw_position + run_index)::INT AS final_position,
       s.race_id <> e.race_id AS crossed_race
FROM traced e
LEFT JOIN ordered_results s ON s.row_no = e.source_row
