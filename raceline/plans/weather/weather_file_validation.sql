-- uses: parsed_documents
WITH counted AS (
    SELECT *,
           CASE WHEN doc IS NOT NULL THEN coalesce(json_array_length(doc, '$.data'), 0)::INT END AS observations,
           5 - list_count([temp, pressure, humidity, wind_speed, clouds]) + (weather_desc IS NULL)::INT AS lacking
    FROM parsed_documents
)
SELECT file_id,
       CASE WHEN coalesce(body, '') = '' THEN 'empty'
            WHEN doc IS NULL THEN 'malformed'
            WHEN observations = 0 THEN 'no_observation'
            WHEN time_unix IS NULL THEN 'no_time'
            WHEN lacking > 0 THEN 'incomplete'
            ELSE 'ok' END AS verdict,
       observations,
       CASE WHEN observations > 0 THEN lacking::INT END AS missing_values,
       verdict IN ('ok', 'incomplete') AS usable
FROM counted
