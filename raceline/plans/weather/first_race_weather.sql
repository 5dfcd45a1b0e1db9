-- uses: race_weather_table
SELECT race_id, file_id, temp, pressure, humidity, wind_speed, clouds, weather_desc,
       count(*) OVER (PARTITION BY race_id) AS documents
FROM race_weather_table
WHERE race_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY file_id) = 1
