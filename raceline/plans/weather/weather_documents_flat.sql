-- uses: parsed_documents
SELECT file_id, series_id, lat, lng, time_unix, obs_date, obs_time,
       temp, pressure, humidity, wind_speed, clouds, weather_desc
FROM parsed_documents
