-- uses: first_race_weather
SELECT race_id,
       CASE WHEN file_id IS NOT NULL THEN 'covered'
            WHEN race_date < DATE '2023-07-02' THEN 'waiting'
            ELSE 'not_run' END AS status,
       coalesce(documents, 0) AS documents, file_id, temp, pressure, humidity, wind_speed, clouds, weather_desc
FROM races
LEFT JOIN first_race_weather USING (race_id)
WHERE season >= 2006
