-- uses: greedy_podium_assignment, finite_forecasts, classified_results
WITH claims AS (
    SELECT candidate_id, race_id, result_id, predicted,
           unnest([1, 2, 3]) AS place, unnest([proba_1, proba_2, proba_3]) AS chance
    FROM greedy_podium_assignment
    JOIN finite_forecasts USING (candidate_id, result_id, race_id)
), picks AS (
    SELECT candidate_id, result_id, place, count(*) OVER (PARTITION BY candidate_id, race_id, place, chance) > 1 AS tied
    FROM claims
    WHERE predicted = 0 OR predicted >= place
    QUALIFY predicted = place
)
SELECT candidate_id, place, count(*) AS picks, count(*) FILTER (actual = place) AS hits,
       count(*) FILTER (tied) AS tied_picks, count(*) FILTER (tied AND actual = place) AS tied_hits
FROM picks
LEFT JOIN classified_results USING (result_id)
GROUP BY candidate_id, place
