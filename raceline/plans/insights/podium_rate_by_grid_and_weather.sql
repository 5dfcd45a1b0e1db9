-- uses: ordered_results, first_race_weather
SELECT grid, weather_desc, count(*) AS entries, count(*) FILTER (raw_position = 1) AS wins,
       count(*) FILTER (raw_position BETWEEN 1 AND 3) AS podiums, count(*) - count(raw_position) AS unclassified,
       podiums / entries AS podium_rate, unclassified / entries AS unclassified_rate
FROM ordered_results
LEFT JOIN first_race_weather USING (race_id)
GROUP BY grid, weather_desc
