SELECT series_id, url_path, count(DISTINCT fetch_id) OVER address AS fetches, fetch_id, http_status
FROM report_pages
WINDOW address AS (PARTITION BY series_id, url_path)
QUALIFY row_number() OVER (PARTITION BY series_id, url_path ORDER BY fetched_at DESC, fetch_id DESC) = 1
