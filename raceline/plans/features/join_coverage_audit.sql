-- uses: results_qualifying_join, first_race_weather
SELECT season, count(*) AS result_rows,
       count(*) FILTER (driver_id NOT IN (SELECT driver_id FROM drivers)) AS no_driver,
       count(*) FILTER (constructor_id NOT IN (SELECT constructor_id FROM constructors)) AS no_constructor,
       count(*) FILTER (matches = 0) AS no_qualifying,
       count(*) FILTER (matches > 1) AS many_qualifying,
       count(*) FILTER (documents IS NULL) AS no_weather,
       count(*) FILTER (documents > 1) AS many_weather,
       sum(greatest(matches, 1) * coalesce(documents, 1))::BIGINT AS unguarded_rows
FROM (SELECT DISTINCT result_id, race_id, driver_id, constructor_id, matches FROM results_qualifying_join)
LEFT JOIN races USING (race_id)
LEFT JOIN first_race_weather USING (race_id)
GROUP BY season
