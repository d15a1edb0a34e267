WITH header AS (
    SELECT column_name, (row_number() OVER ())::INT AS position FROM (DESCRIBE case_reports)
),
cells AS (
    SELECT column_name,
           CASE WHEN coalesce(value, '') = '' THEN 'null'
                WHEN regexp_full_match(value, '-?[0-9]{1,18}') THEN 'integer'
                WHEN regexp_full_match(value, '-?[0-9]+([.][0-9]+)?') THEN 'decimal'
                WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d')
                     AND try_cast(value AS DATE) IS NOT NULL THEN 'date'
                ELSE 'other' END AS class
    FROM case_reports UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
tallies AS (
    SELECT column_name, position,
           count(*) FILTER (class = 'null') AS null_values,
           count(*) FILTER (class = 'integer') AS integer_values,
           count(*) FILTER (class = 'decimal') AS decimal_values,
           count(*) FILTER (class = 'date') AS date_values,
           count(*) FILTER (class = 'other') AS other_values
    FROM header LEFT JOIN cells USING (column_name)
    GROUP BY column_name, position
)
SELECT *, CASE WHEN other_values > 0 THEN 'string'
               WHEN date_values > 0 THEN if(integer_values + decimal_values = 0, 'date', 'string')
               WHEN decimal_values > 0 THEN 'double'
               WHEN integer_values > 0 THEN 'bigint'
               ELSE 'string' END AS inferred_type
FROM tallies
