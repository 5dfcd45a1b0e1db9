SELECT *,
       CASE WHEN regexp_full_match(q1, '[0-9]{1,2}:[0-5][0-9]\.[0-9]{3}')
            THEN (split_part(q1, ':', 1)::INT * 60000 + split_part(q1, ':', 2)::DECIMAL * 1000)::DOUBLE END AS q1_ms,
       CASE WHEN regexp_full_match(q2, '[0-9]{1,2}:[0-5][0-9]\.[0-9]{3}')
            THEN (split_part(q2, ':', 1)::INT * 60000 + split_part(q2, ':', 2)::DECIMAL * 1000)::DOUBLE END AS q2_ms,
       CASE WHEN regexp_full_match(q3, '[0-9]{1,2}:[0-5][0-9]\.[0-9]{3}')
            THEN (split_part(q3, ':', 1)::INT * 60000 + split_part(q3, ':', 2)::DECIMAL * 1000)::DOUBLE END AS q3_ms
FROM qualifying
