-- uses: split_features, number_values, one_hot_vocabulary
WITH totals AS (
    SELECT split, count(*) AS total FROM split_features GROUP BY split
), uses AS (
    SELECT feature, unnest(['train', 'validation']) AS split, unnest([train_rows, validation_rows]) AS ones
    FROM one_hot_vocabulary
)
SELECT split, feature, count(value) AS present, count(*) - count(value) AS missing, avg(value) AS mean,
       CASE WHEN min(value) = max(value) THEN 0 ELSE stddev_pop(value) END AS std
FROM number_values
WHERE split <> 'none'
GROUP BY split, feature
UNION ALL
SELECT split, feature, total, 0, ones / total, sqrt(ones * (total - ones)) / total
FROM uses
JOIN totals USING (split)
