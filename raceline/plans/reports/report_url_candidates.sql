-- uses: race_name_slugs
SELECT race_id, unnest([1, 2, 3, 4, 5]) AS template_no, series_id,
       unnest([
           printf('/race-results-%d-%s-grand-prix/', season, slug),
           printf('/race-results-%d-%s-gp/', season, slug),
           printf('/race-result-%d-%s-gp/', season, slug),
           printf('/%d-%s-grand-prix-race-results/', season, slug),
           printf('/%d-%s-grand-prix-results/', season, slug)
       ]) AS url_path
FROM races
JOIN race_name_slugs USING (race_name)
WHERE season >= 2006
