WITH calendar AS (
    SELECT location, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM daily_cases GROUP BY location
)
SELECT location, c.date, d.date IS NOT NULL AS reported,
       last_value(total_cases IGNORE NULLS) OVER so_far AS total_cases,
       last_value(total_deaths IGNORE NULLS) OVER so_far AS total_deaths,
       (c.date - max(d.date) FILTER (d.total_cases IS NOT NULL) OVER so_far)::INT AS days_stale
FROM calendar c LEFT JOIN daily_cases d USING (location, date)
WINDOW so_far AS (PARTITION BY location ORDER BY c.date)
