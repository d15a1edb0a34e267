SELECT CASE grouping(continent, location)
           WHEN 0 THEN 'location' WHEN 1 THEN 'continent' ELSE 'world' END AS level,
       continent, location, week_start, count(DISTINCT location) AS locations,
       sum(new_cases)::BIGINT AS new_cases, sum(new_deaths)::BIGINT AS new_deaths,
       sum(new_cases) FILTER (tested) / sum(new_tests) FILTER (tested) AS positivity
FROM (
    SELECT *, date_trunc('week', date)::DATE AS week_start,
           new_cases IS NOT NULL AND new_tests > 0 AS tested
    FROM daily_cases WHERE continent IS NOT NULL
)
GROUP BY week_start, ROLLUP (continent, location)
