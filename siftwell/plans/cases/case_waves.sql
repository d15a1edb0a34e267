WITH high AS (
    SELECT d.location, d.date, sum(w.new_cases) AS cases
    FROM daily_cases d
    JOIN daily_cases w ON w.location = d.location AND w.date BETWEEN d.date - 6 AND d.date
    WHERE d.population > 0
    GROUP BY d.location, d.date, d.population
    HAVING cases * 2000 >= d.population
),
pauses AS (SELECT *, date - lag(date) OVER (PARTITION BY location ORDER BY date) AS pause FROM high),
numbered AS (
    SELECT *, count(*) FILTER (pause > 7) OVER (PARTITION BY location ORDER BY date) AS wave
    FROM pauses
)
SELECT location, min(date) AS wave_start, max(date) AS wave_end, count(*) AS high_days,
       first(date ORDER BY cases DESC, date) AS peak_date, max(cases)::BIGINT AS peak_cases_7d
FROM numbered GROUP BY location, wave
