SELECT received_at::DATE AS fetch_day, count(*) AS calls,
       count(*) FILTER (http_status = 200) AS succeeded,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status IS NULL) AS timed_out,
       count(*) FILTER (http_status NOT IN (200, 429)) AS failed
FROM (SELECT DISTINCT * FROM weather_replies)
GROUP BY fetch_day
