-- uses: race_feature_table
SELECT *,
       CASE WHEN season <= 2021 THEN 'train' WHEN season = 2022 THEN 'validation' ELSE 'none' END AS split,
       CASE WHEN final_position > 3 THEN 0 ELSE final_position END AS label
FROM race_feature_table
