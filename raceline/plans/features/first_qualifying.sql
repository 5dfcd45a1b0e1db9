-- uses: timed_qualifying
SELECT * EXCLUDE (posted_at)
FROM timed_qualifying
QUALIFY row_number() OVER (PARTITION BY race_id, driver_id, constructor_id ORDER BY qualify_id) = 1
