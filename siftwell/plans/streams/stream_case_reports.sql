SELECT location, count(*) AS days, avg(new_cases) AS average_new_cases,
       first(date ORDER BY new_cases DESC, date) FILTER (new_cases IS NOT NULL) AS peak_date,
       max(new_cases) AS peak_new_cases
FROM latest_revisions GROUP BY location
