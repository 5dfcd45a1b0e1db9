WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS doc
    FROM weather_files
    WHERE ends_with(file_name, '.json')
)
SELECT *,
       CASE WHEN json_type(doc, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.lat')::DOUBLE END AS lat,
       CASE WHEN json_type(doc, '$.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.lon')::DOUBLE END AS lng,
       CASE WHEN json_type(doc, '$.data[0].temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.data[0].temp')::DOUBLE END AS "temp",
       CASE WHEN json_type(doc, '$.data[0].pressure') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.data[0].pressure')::DOUBLE END AS pressure,
       CASE WHEN json_type(doc, '$.data[0].humidity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.data[0].humidity')::DOUBLE END AS humidity,
       CASE WHEN json_type(doc, '$.data[0].wind_speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.data[0].wind_speed')::DOUBLE END AS wind_speed,
       CASE WHEN json_type(doc, '$.data[0].clouds') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.data[0].clouds')::DOUBLE END AS clouds,
       CASE WHEN json_type(doc, '$.data[0].weather[0].main') = 'VARCHAR'
            THEN doc ->> '$.data[0].weather[0].main' END AS weather_desc,
       CASE WHEN json_type(doc, '$.data[0].dt') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.data[0].dt' AS BIGINT) END AS time_unix,
       make_timestamp(time_unix * 1000000)::DATE AS obs_date,
       strftime(make_timestamp(time_unix * 1000000), '%H:%M:%S') AS obs_time
FROM documents
