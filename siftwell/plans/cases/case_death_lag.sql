SELECT c.location, (d.date - c.date)::INT AS lag_days, count(*) AS pairs,
       CASE WHEN min(c.new_cases) < max(c.new_cases) AND min(d.new_deaths) < max(d.new_deaths)
            THEN round(corr(c.new_cases, d.new_deaths), 9) END AS correlation
FROM daily_cases c
JOIN daily_cases d ON d.location = c.location AND d.date BETWEEN c.date AND c.date + 21
WHERE c.new_cases IS NOT NULL AND d.new_deaths IS NOT NULL
GROUP BY c.location, lag_days
HAVING count(*) >= 14
