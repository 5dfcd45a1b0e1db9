-- uses: number_values, held_categories, feature_scaler_stats
WITH feature_values AS (
    SELECT result_id, split, feature AS name, feature, value FROM number_values
    UNION ALL
    SELECT result_id, split, source_column, feature, 1 FROM held_categories
), scores AS (
    SELECT result_id, v.split, name,
           CASE WHEN value IS NULL THEN NULL WHEN std > 0 THEN (value - mean) / std ELSE 0 END AS z
    FROM feature_values v
    LEFT JOIN feature_scaler_stats s ON s.feature = v.feature AND s.split = 'train'
)
SELECT result_id, split,
       max(z) FILTER (name = 'grid') AS z_grid,
       max(z) FILTER (name = 'q1_ms') AS z_q1_ms,
       max(z) FILTER (name = 'q2_ms') AS z_q2_ms,
       max(z) FILTER (name = 'q3_ms') AS z_q3_ms,
       max(z) FILTER (name = 'season') AS z_season,
       max(z) FILTER (name = 'round_no') AS z_round_no,
       max(z) FILTER (name = 'temp') AS z_temp,
       max(z) FILTER (name = 'pressure') AS z_pressure,
       max(z) FILTER (name = 'humidity') AS z_humidity,
       max(z) FILTER (name = 'wind_speed') AS z_wind_speed,
       max(z) FILTER (name = 'clouds') AS z_clouds,
       max(z) FILTER (name = 'age') AS z_age,
       max(z) FILTER (name = 'constructor_name') AS z_constructor,
       max(z) FILTER (name = 'race_name') AS z_race,
       max(z) FILTER (name = 'weather_desc') AS z_weather
FROM scores
GROUP BY result_id, split
