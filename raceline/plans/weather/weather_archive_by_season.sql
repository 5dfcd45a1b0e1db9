SELECT file_id, series_id, CASE WHEN regexp_matches(file_name, '^[0-9]{4}_') THEN file_name[1:4]::INT END AS season,
       file_name, body
FROM weather_files
WHERE ends_with(file_name, '.json')
