SELECT day, coalesce(p.posts, 0) AS posts, new_cases,
       CASE WHEN new_cases > 0 THEN 1000 * coalesce(p.posts, 0) / new_cases END AS posts_per_1000_cases
FROM (SELECT day, count(*) AS posts FROM distinct_posts WHERE day IS NOT NULL GROUP BY day) p
FULL JOIN (
    SELECT date AS day, sum(new_cases)::BIGINT AS new_cases
    FROM daily_cases WHERE continent IS NOT NULL GROUP BY date
) USING (day)
