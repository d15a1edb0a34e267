WITH cohorts AS (
    SELECT customerid, date_trunc('month', min(day))::DATE AS cohort_month
    FROM purchases GROUP BY customerid
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, day)::INT AS months_since,
       count(DISTINCT customerid) AS customers, cohort_size, customers / cohort_size AS retention
FROM purchases JOIN cohorts USING (customerid) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
