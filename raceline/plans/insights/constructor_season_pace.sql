-- uses: ordered_results, first_qualifying
WITH gaps AS (
    SELECT constructor_id, season, actual, q1_ms - min(q1_ms) OVER (PARTITION BY race_id) AS gap
    FROM ordered_results
    LEFT JOIN first_qualifying USING (race_id, driver_id, constructor_id)
)
SELECT constructor_id, season, constructor_name, count(*) AS entries, count(gap) AS timed_entries,
       count(*) FILTER (actual > 0) AS podiums, median(gap) AS median_gap_ms
FROM gaps
LEFT JOIN constructors USING (constructor_id)
GROUP BY constructor_id, season, constructor_name
