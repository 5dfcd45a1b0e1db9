-- uses: report_url_candidates, latest_fetches
WITH addresses AS (
    SELECT series_id, url_path, min(race_id) AS race_id
    FROM report_url_candidates
    JOIN races USING (race_id, series_id)
    WHERE race_date < DATE '2023-07-02'
    GROUP BY series_id, url_path
)
SELECT series_id, url_path, race_id, fetch_id AS last_fetch_id,
       CASE
           WHEN fetch_id IS NULL THEN 'never_fetched'
           WHEN http_status IS NULL THEN 'timed_out'
           WHEN http_status = 429 THEN 'throttled'
           ELSE 'server_error'
       END AS reason
FROM addresses
LEFT JOIN latest_fetches USING (series_id, url_path)
WHERE http_status IS NULL OR http_status = 429 OR http_status >= 500
