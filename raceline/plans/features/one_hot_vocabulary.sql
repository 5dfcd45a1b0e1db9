-- uses: held_categories
SELECT source_column, category, feature, (11 + row_number() OVER (ORDER BY source_column, category))::INT AS slot,
       count(*) FILTER (split = 'train') AS train_rows,
       count(*) FILTER (split = 'validation') AS validation_rows,
       count(*) FILTER (split = 'none') AS later_rows
FROM held_categories
GROUP BY source_column, category, feature
