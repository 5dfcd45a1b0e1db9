-- uses: race_entry_table, finish_position_fill, qualifying_time_fill
SELECT result_id, race_id, driver_id, constructor_id, series_id, season, round_no, race_name, constructor_name,
       driver_code, grid, final_position, q1_ms, q2_ms, q3_ms,
       CASE WHEN length(dob) = 10 AND try_cast(dob AS DATE)::VARCHAR = dob
            THEN floor((race_date - try_cast(dob AS DATE)) / 365)::INT END AS age,
       temp, pressure, humidity, wind_speed, clouds, weather_desc
FROM (
    SELECT * REPLACE (
        CASE WHEN isfinite(temp) THEN temp END AS temp,
        CASE WHEN isfinite(pressure) THEN pressure END AS pressure,
        CASE WHEN isfinite(humidity) THEN humidity END AS humidity,
        CASE WHEN isfinite(wind_speed) THEN wind_speed END AS wind_speed,
        CASE WHEN isfinite(clouds) THEN clouds END AS clouds
    )
    FROM race_entry_table
)
JOIN finish_position_fill USING (result_id, race_id)
JOIN qualifying_time_fill USING (result_id, race_id)
