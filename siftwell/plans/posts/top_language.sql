SELECT language, count(*) AS posts
FROM distinct_posts GROUP BY language ORDER BY posts DESC, language LIMIT 1
