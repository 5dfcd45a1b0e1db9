-- uses: report_url_candidates, latest_fetches, report_page_fields
WITH winners AS (
    SELECT race_id, count(*) OVER (PARTITION BY race_id) AS answering, template_no, fetch_id, weather, air_temp
    FROM report_url_candidates
    JOIN latest_fetches USING (series_id, url_path)
    JOIN report_page_fields USING (fetch_id)
    QUALIFY template_no = max(template_no) OVER (PARTITION BY race_id)
)
SELECT race_id, coalesce(answering, 0)::INT AS answering_pages, template_no, fetch_id, weather, air_temp
FROM races
LEFT JOIN winners USING (race_id)
WHERE season >= 2006
