SELECT d.location, d.date, d.new_cases, count(w.new_cases) AS reported_days,
       avg(w.new_cases) AS average_7d,
       CASE WHEN d.population > 0 THEN average_7d * 1000000 / d.population END AS average_per_million
FROM daily_cases d
JOIN daily_cases w ON w.location = d.location AND w.date BETWEEN d.date - 6 AND d.date
GROUP BY d.location, d.date, d.new_cases, d.population
