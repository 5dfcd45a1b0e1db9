-- uses: split_features, held_categories, one_hot_vocabulary
WITH known AS (
    SELECT feature, (row_number() OVER (ORDER BY slot) - 1)::INT AS number FROM one_hot_vocabulary WHERE train_rows > 0
)
SELECT result_id, season, (SELECT count(*) FROM known)::INT AS width,
       coalesce(list(number ORDER BY number) FILTER (number IS NOT NULL), []) AS ones,
       (count(category) - count(number))::INT AS unseen
FROM split_features
LEFT JOIN held_categories USING (result_id)
LEFT JOIN known USING (feature)
GROUP BY result_id, season
