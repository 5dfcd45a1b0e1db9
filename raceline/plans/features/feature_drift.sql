-- uses: feature_scaler_stats
SELECT feature,
       (v.mean - t.mean) / nullif(t.std, 0) AS mean_shift,
       v.std / nullif(t.std, 0) AS spread_ratio,
       v.missing / (v.present + v.missing) - t.missing / (t.present + t.missing) AS missing_change
FROM (FROM feature_scaler_stats WHERE split = 'train') t
FULL JOIN (FROM feature_scaler_stats WHERE split = 'validation') v USING (feature)
