WITH starters AS (
    SELECT race_id, CASE WHEN finish IN ('1', '2', '3') THEN finish::INT ELSE 0 END AS actual,
           row_number() OVER (PARTITION BY race_id ORDER BY if(grid >= 1, grid, NULL), driver_id, result_id) AS n
    FROM race_results
), classes AS (
    SELECT race_id,
           avg((actual = class)::INT) * avg((actual = class)::INT) FILTER (if(n <= 3, n, 0) = class) AS part
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS class FROM starters)
    GROUP BY race_id, class
)
SELECT race_id, sum(part) AS grid_precision FROM classes GROUP BY race_id
