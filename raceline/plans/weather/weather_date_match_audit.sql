-- uses: parsed_documents
WITH named AS (
    SELECT file_id, d.series_id, obs_date, min(race_id) AS named_race_id
    FROM parsed_documents d
    JOIN races r ON r.series_id = d.series_id AND d.file_name = r.season || '_' || r.race_name || '.json'
    GROUP BY ALL
)
SELECT file_id, named_race_id, obs_date, count(race_id) AS date_matches,
       CASE WHEN obs_date IS NULL THEN 'undated'
            WHEN count(race_id) = 0 THEN 'no_race'
            WHEN NOT bool_or(race_id = named_race_id) THEN 'wrong_race'
            WHEN count(race_id) > 1 THEN 'shared_date'
            ELSE 'ok' END AS verdict
FROM named n
LEFT JOIN races r ON r.series_id = n.series_id AND r.race_date = n.obs_date
GROUP BY file_id, named_race_id, obs_date
