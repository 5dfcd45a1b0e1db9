-- uses: race_weighted_precision
WITH run AS (
    SELECT series_id, season, max(round_no) AS last_round
    FROM races
    WHERE race_id IN (SELECT race_id FROM race_results)
    GROUP BY ALL
)
SELECT candidate_id, series_id, season, count(*) AS scored_races, last_round, sum(weighted_precision) AS precision_sum,
       CASE WHEN last_round >= 1 THEN sum(weighted_precision) / last_round END AS score,
       avg(weighted_precision) AS mean_precision
FROM race_weighted_precision
JOIN races USING (race_id)
LEFT JOIN run USING (series_id, season)
GROUP BY candidate_id, series_id, season, last_round
