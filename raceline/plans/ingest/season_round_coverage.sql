WITH planned AS (
    SELECT series_id, season, round_no, bool_or(race_id IN (SELECT race_id FROM race_results)) AS run
    FROM races
    GROUP BY series_id, season, round_no
), bounded AS (
    SELECT *, max(round_no) FILTER (run) OVER (PARTITION BY series_id, season) AS highest FROM planned
)
SELECT series_id, season, count(*) AS planned_rounds, count(*) FILTER (run) AS run_rounds, max(highest) AS last_round,
       coalesce(list(round_no ORDER BY round_no) FILTER (NOT run AND round_no < highest), []) AS skipped_rounds
FROM bounded
GROUP BY series_id, season
