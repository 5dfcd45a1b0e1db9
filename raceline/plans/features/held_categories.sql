-- uses: split_features
SELECT result_id, split, source_column, category, source_column || '_' || category AS feature
FROM split_features UNPIVOT (category FOR source_column IN (constructor_name, race_name, weather_desc))
