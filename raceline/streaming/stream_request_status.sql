WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY lat, lon, dt ORDER BY received_at, reply_id) AS attempt
    FROM (SELECT DISTINCT * FROM weather_replies)
)
SELECT lat, lon, dt, count(*) AS attempts,
       first(reply_id ORDER BY attempt) FILTER (http_status = 200) AS first_success_id,
       coalesce(min(attempt) FILTER (http_status = 200) - 1, count(*)) AS failures_before,
       last(http_status ORDER BY attempt) AS last_status
FROM numbered
GROUP BY lat, lon, dt
