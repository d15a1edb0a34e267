SELECT day, language, count(*) AS posts
FROM distinct_posts WHERE language = 'en' GROUP BY ALL ORDER BY posts DESC, day LIMIT 1
