-- uses: era_races
SELECT r.race_id, series_id, season, race_name, kept.race_id AS kept_race_id, r.entry_no::INT AS entry_no,
       (r.race_date - kept.race_date)::INT AS days_after_kept,
       r.circuit_id = kept.circuit_id AS same_circuit,
       (SELECT count(*) FROM race_results x WHERE x.race_id = r.race_id) AS result_rows
FROM era_races r
JOIN era_races kept USING (series_id, season, race_name)
WHERE r.entry_no > 1 AND kept.entry_no = 1
