SELECT location, date AS peak_date, new_cases, new_deaths, total_deaths
FROM typed_cases
WHERE new_cases IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY location ORDER BY new_cases DESC, date, new_deaths, total_deaths) = 1
