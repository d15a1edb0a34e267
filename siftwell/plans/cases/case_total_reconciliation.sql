WITH measures (location, date, measure, new_value, total_value) AS (
    SELECT location, date, 'cases', new_cases, total_cases FROM daily_cases
    UNION ALL SELECT location, date, 'deaths', new_deaths, total_deaths FROM daily_cases
)
SELECT d.location, d.date, d.measure,
       CASE WHEN d.total_value < p.total_value THEN 'total_fell'
            WHEN d.new_value < 0 THEN 'negative_new'
            WHEN d.total_value <> p.total_value::HUGEINT + d.new_value THEN 'mismatch' END AS problem,
       p.total_value AS previous_total, d.new_value, d.total_value
FROM measures d
LEFT JOIN measures p ON p.location = d.location AND p.measure = d.measure AND p.date = d.date - 1
WHERE problem IS NOT NULL
