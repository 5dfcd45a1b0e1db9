-- uses: parsed_documents
SELECT lat, lng, obs_date, file_id, obs_time, temp, pressure, humidity, wind_speed, clouds, weather_desc,
       count(*) OVER (PARTITION BY lat, lng, obs_date) AS versions
FROM parsed_documents
WHERE lat IS NOT NULL AND lng IS NOT NULL AND obs_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lat, lng, obs_date ORDER BY landed_at DESC, file_id DESC) = 1
