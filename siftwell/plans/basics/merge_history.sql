SELECT *
FROM (
    SELECT location, date, total_cases, new_cases, total_deaths, new_deaths FROM typed_cases
    UNION ALL
    SELECT location, date, total_cases, new_cases, total_deaths, new_deaths FROM typed_case_lines
)
WHERE location IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY location, date
    ORDER BY total_cases NULLS LAST, new_cases NULLS LAST, total_deaths NULLS LAST,
             new_deaths NULLS LAST) = 1
