SELECT new_cases AS raw,
       try_cast(regexp_extract(new_cases, '^(-?[0-9]+)([.][0-9]+)?$', 1) AS BIGINT) AS result
FROM case_reports
