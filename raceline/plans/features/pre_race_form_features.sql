-- uses: classified_results
WITH dated AS (SELECT * FROM classified_results JOIN races USING (race_id)),
recent AS (
    SELECT result_id, avg(raw_position) AS driver_recent_position
    FROM (
        SELECT own.result_id, past.raw_position
        FROM dated own JOIN dated past ON past.driver_id = own.driver_id AND past.race_date < own.race_date
        QUALIFY row_number() OVER (PARTITION BY own.result_id ORDER BY past.race_date DESC, past.result_id DESC) <= 5
    )
    GROUP BY result_id
)
SELECT result_id, race_id, driver_id, constructor_id,
       count(*) OVER career AS driver_starts,
       count(*) FILTER (raw_position BETWEEN 1 AND 3) OVER career AS driver_podiums,
       driver_recent_position,
       count(*) OVER past_year AS constructor_starts,
       avg(coalesce(raw_position BETWEEN 1 AND 3, false)::INT) OVER past_year AS constructor_podium_rate,
       avg((raw_position IS NULL)::INT) OVER past_year AS constructor_unclassified_rate
FROM dated LEFT JOIN recent USING (result_id)
WINDOW career AS (PARTITION BY driver_id ORDER BY race_date RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       past_year AS (PARTITION BY constructor_id ORDER BY race_date RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING)
QUALIFY season >= 2006
