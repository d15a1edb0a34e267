WITH incidence AS (
    SELECT d.location, d.date, sum(w.new_cases)::BIGINT AS cases_14d,
           (sum(w.new_cases) * 1000000 // d.population)::BIGINT AS per_million
    FROM daily_cases d
    JOIN daily_cases w ON w.location = d.location AND w.date BETWEEN d.date - 13 AND d.date
    WHERE d.population > 0
    GROUP BY d.location, d.date, d.population
    HAVING cases_14d > 0
)
SELECT date,
       (row_number() OVER (PARTITION BY date ORDER BY per_million DESC, location))::INT AS position,
       location, cases_14d, per_million
FROM incidence
QUALIFY position <= 10
