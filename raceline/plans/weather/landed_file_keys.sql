WITH named AS (
    SELECT file_id, series_id, file_name,
           CASE WHEN regexp_full_match(file_name, '(?s)[0-9]{4}_.+\.json') THEN file_name[1:4]::INT END AS season,
           CASE WHEN season IS NOT NULL THEN substr(file_name, 6, length(file_name) - 10) END AS race_name
    FROM weather_files
), first_races AS (
    SELECT series_id, season, race_name, min(race_id) AS race_id FROM races GROUP BY ALL
)
SELECT file_id, series_id, file_name, season, race_name, race_id,
       CASE WHEN NOT ends_with(file_name, '.json') THEN 'ignored'
            WHEN season IS NULL THEN 'bad_name'
            WHEN race_id IS NULL THEN 'unknown_race'
            ELSE 'race' END AS status
FROM named
LEFT JOIN first_races USING (series_id, season, race_name)
