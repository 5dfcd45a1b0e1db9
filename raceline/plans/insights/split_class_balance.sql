-- uses: split_features, finish_position_fill
SELECT split, label, count(*) AS entries, count(DISTINCT race_id) AS races,
       count(*) - count(raw_position) AS filled_entries, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM split_features
JOIN finish_position_fill USING (result_id, race_id)
GROUP BY split, label
