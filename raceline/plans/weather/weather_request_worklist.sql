-- uses: era_races
SELECT race_id, series_id, season, race_name, file_name, lat, lng AS lon, start_unix AS dt,
       lat IS NOT NULL AND lng IS NOT NULL AND start_unix IS NOT NULL AS sendable
FROM era_races r
LEFT JOIN circuits USING (circuit_id)
WHERE entry_no = 1 AND race_date < DATE '2023-07-02'
  AND NOT EXISTS (FROM weather_files f WHERE f.series_id = r.series_id AND f.file_name = r.file_name)
