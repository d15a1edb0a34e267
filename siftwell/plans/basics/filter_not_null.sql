SELECT location, date, total_cases, new_cases, total_deaths, new_deaths
FROM typed_cases WHERE new_cases IS NOT NULL
