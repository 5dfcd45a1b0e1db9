WITH names AS (
    SELECT race_name, count(*) AS races, string_split(race_name, ' ') AS words FROM races GROUP BY race_name
), places AS (
    SELECT race_name, races, array_to_string(words[1:greatest(len(words) - 2, 1)], ' ') AS place FROM names
), slugs AS (
    SELECT race_name, lower(replace(place, ' ', '-')) AS slug,
           lower(CASE WHEN length(place) = 2 THEN place[1] || '-' || place[2] ELSE place END) AS legacy_slug, races
    FROM places
)
SELECT *, count(*) OVER (PARTITION BY slug) AS names_with_slug FROM slugs
