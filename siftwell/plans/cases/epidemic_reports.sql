SELECT a.location, average_new_cases, peak_date, new_cases, new_deaths, total_deaths
FROM (SELECT location, avg(new_cases) AS average_new_cases FROM typed_cases GROUP BY location) a
LEFT JOIN peak_days p ON a.location IS NOT DISTINCT FROM p.location
