-- uses: era_races, weather_documents_flat
SELECT race_id, file_id, time_unix - start_unix AS offset_seconds,
       temp, pressure, humidity, wind_speed, clouds, weather_desc
FROM era_races
LEFT JOIN circuits c USING (circuit_id)
LEFT JOIN weather_documents_flat d
       ON d.lat = c.lat AND d.lng = c.lng AND time_unix >= start_unix - 43200 AND time_unix <= start_unix + 43200
QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY abs(time_unix - start_unix), time_unix, file_id) = 1
