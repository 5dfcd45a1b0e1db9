-- uses: latest_fetches, report_page_fields
SELECT series_id, url_path, fetches, fetch_id, http_status, weather, air_temp
FROM latest_fetches
LEFT JOIN report_page_fields USING (fetch_id)
