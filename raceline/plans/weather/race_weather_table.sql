-- uses: weather_documents_flat
SELECT file_id, race_id, circuit_id, season, obs_date, race_name,
       temp, pressure, humidity, wind_speed, clouds, weather_desc
FROM weather_documents_flat d
LEFT JOIN races r ON r.series_id = d.series_id AND r.race_date = d.obs_date
