-- uses: split_features, one_hot_vocabulary
SELECT result_id, race_id, series_id, driver_id, driver_code, split, label,
       grid, q1_ms, q2_ms, q3_ms, season, round_no, temp, pressure, humidity, wind_speed, clouds, age,
       c.slot AS constructor_slot, r.slot AS race_slot, w.slot AS weather_slot,
       (SELECT 12 + count(*) FROM one_hot_vocabulary)::INT AS feature_count
FROM split_features
LEFT JOIN one_hot_vocabulary c ON c.source_column = 'constructor_name' AND c.category = constructor_name
LEFT JOIN one_hot_vocabulary r ON r.source_column = 'race_name' AND r.category = race_name
LEFT JOIN one_hot_vocabulary w ON w.source_column = 'weather_desc' AND w.category = weather_desc
