SELECT *,
       CASE WHEN regexp_full_match(finish, '[0-9]{1,3}') THEN finish::INT END AS raw_position,
       CASE WHEN finish IN ('1', '2', '3') THEN finish::INT ELSE 0 END AS actual
FROM race_results
