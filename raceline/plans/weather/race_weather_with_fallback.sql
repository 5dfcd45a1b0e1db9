-- uses: report_weather_scrape, report_page_fields, first_race_weather
SELECT race_id,
       coalesce(p.weather, weather_desc) AS description,
       CASE WHEN p.weather IS NOT NULL THEN 'page' WHEN weather_desc IS NOT NULL THEN 'service' ELSE 'none' END
           AS description_source,
       coalesce(air_temp_c, temp - 273.15) AS temp_c,
       CASE WHEN air_temp_c IS NOT NULL THEN 'page' WHEN temp IS NOT NULL THEN 'service' ELSE 'none' END AS temp_source
FROM races
JOIN report_weather_scrape USING (race_id)
LEFT JOIN report_page_fields p USING (fetch_id)
LEFT JOIN first_race_weather USING (race_id)
WHERE race_date < DATE '2023-07-02'
