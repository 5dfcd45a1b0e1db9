-- uses: split_features
SELECT *
FROM (
    SELECT result_id, split,
           COLUMNS('^(grid|q[123]_ms|season|round_no|temp|pressure|humidity|wind_speed|clouds|age)$')::DOUBLE
    FROM split_features
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (result_id, split))))
