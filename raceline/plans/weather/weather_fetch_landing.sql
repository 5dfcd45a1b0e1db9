-- uses: weather_request_worklist
WITH counted AS (
    SELECT lat, lon, dt, count(DISTINCT reply_id) AS logged FROM weather_replies GROUP BY ALL
), successes AS (
    SELECT lat, lon, dt, reply_id, body
    FROM weather_replies
    WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY lat, lon, dt ORDER BY received_at, reply_id) = 1
)
SELECT race_id, series_id, file_name,
       CASE WHEN NOT sendable THEN 'unsendable'
            WHEN logged IS NULL THEN 'no_reply'
            WHEN reply_id IS NOT NULL THEN 'landed'
            ELSE 'failed' END AS outcome,
       coalesce(logged, 0) AS replies, reply_id, body
FROM weather_request_worklist
LEFT JOIN counted USING (lat, lon, dt)
LEFT JOIN successes USING (lat, lon, dt)
