-- uses: grid_order_races
SELECT series_id, season, count(*) AS scored_races, max(round_no) AS last_round,
       CASE WHEN max(round_no) >= 1 THEN sum(grid_precision) / max(round_no) END AS score
FROM grid_order_races
JOIN races USING (race_id)
WHERE season >= 2006
GROUP BY series_id, season
