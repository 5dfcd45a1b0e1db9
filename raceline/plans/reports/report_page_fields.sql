SELECT DISTINCT fetch_id,
       nullif(trim(regexp_extract(html, '<p(?: [^>]*)?>Weather: ([^<]*)', 1), ' '), '') AS weather,
       nullif(trim(regexp_extract(html, '<p(?: [^>]*)?>Air temp: ([^<]*)', 1), ' '), '') AS air_temp,
       try_cast(regexp_extract(air_temp, '^(-?[0-9]+(?:\.[0-9]+)?) ?°C$', 1) AS DOUBLE) AS air_temp_c
FROM report_pages
WHERE http_status <> 404
