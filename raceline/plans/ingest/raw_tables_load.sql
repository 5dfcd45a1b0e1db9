-- Each table gets one padding row, so that an empty one still lists its columns.
WITH padding AS (
    SELECT true AS padded
), cells AS (
    SELECT 'circuits' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM circuits UNION ALL BY NAME FROM padding)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE padded)))
    UNION ALL SELECT 'constructors', * FROM (SELECT COLUMNS(*)::TEXT FROM constructors UNION ALL BY NAME FROM padding)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE padded)))
    UNION ALL SELECT 'drivers', * FROM (SELECT COLUMNS(*)::TEXT FROM drivers UNION ALL BY NAME FROM padding)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE padded)))
    UNION ALL SELECT 'races', * FROM (SELECT COLUMNS(*)::TEXT FROM races UNION ALL BY NAME FROM padding)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE padded)))
    UNION ALL SELECT 'qualifying', * FROM (SELECT COLUMNS(*)::TEXT FROM qualifying UNION ALL BY NAME FROM padding)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE padded)))
    UNION ALL SELECT 'race_results', * FROM (SELECT COLUMNS(*)::TEXT FROM race_results UNION ALL BY NAME FROM padding)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE padded)))
), checked AS (
    SELECT table_name, column_name,
           CASE WHEN padded IS NULL THEN cell IS NULL OR cell IN ('', '\N') END AS missing,
           CASE
               WHEN column_name = 'finish' THEN regexp_full_match(cell, '[0-9]{1,3}')
               WHEN column_name IN ('q1', 'q2', 'q3') THEN regexp_full_match(cell, '[0-9]{1,2}:[0-5][0-9]\.[0-9]{3}')
               WHEN column_name = 'race_time' THEN regexp_full_match(cell, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
               WHEN column_name = 'dob' THEN length(cell) = 10 AND coalesce(try_cast(cell AS DATE)::TEXT = cell, false)
               ELSE true
           END AS valid
    FROM cells
)
SELECT table_name, column_name, count(missing) AS row_count,
       count(*) FILTER (missing) AS missing_cells,
       count(*) FILTER (NOT missing AND NOT valid) AS invalid_cells,
       count(*) FILTER (NOT missing AND valid) AS stored_values
FROM checked
GROUP BY table_name, column_name
