-- uses: first_qualifying, first_race_weather
SELECT result_id, race_id, driver_id, constructor_id, series_id, season, round_no, race_name, race_date, grid,
       nullif(finish, '\N') AS finish, constructor_name, nullif(driver_code, '\N') AS driver_code,
       nullif(dob, '\N') AS dob, nullif(q1, '\N') AS q1, nullif(q2, '\N') AS q2, nullif(q3, '\N') AS q3,
       temp, pressure, humidity, wind_speed, clouds, weather_desc
FROM race_results
JOIN races USING (race_id)
LEFT JOIN constructors USING (constructor_id)
LEFT JOIN drivers USING (driver_id)
LEFT JOIN first_qualifying USING (race_id, driver_id, constructor_id)
LEFT JOIN first_race_weather USING (race_id)
WHERE season >= 2006
