SELECT *,
       row_number() OVER (PARTITION BY series_id, season, race_name ORDER BY race_id) AS entry_no,
       season || '_' || race_name || '.json' AS file_name,
       CASE WHEN regexp_full_match(race_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN epoch(race_date + try_cast(race_time AS TIME))::BIGINT END AS start_unix
FROM races
WHERE season >= 2006
