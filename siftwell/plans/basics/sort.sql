SELECT location, date, total_cases, new_cases, total_deaths, new_deaths
FROM typed_cases ORDER BY new_cases DESC, date
