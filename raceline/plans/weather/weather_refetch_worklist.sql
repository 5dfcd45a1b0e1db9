-- uses: era_races, parsed_documents
WITH landed AS (
    SELECT race_id, file_id, file_name, race_date, obs_date
    FROM era_races
    JOIN parsed_documents USING (series_id, file_name)
    WHERE entry_no = 1
    QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY file_id) = 1
)
SELECT *, CASE WHEN obs_date IS NULL THEN 'undated' ELSE 'wrong_date' END AS reason
FROM landed
WHERE obs_date IS DISTINCT FROM race_date
