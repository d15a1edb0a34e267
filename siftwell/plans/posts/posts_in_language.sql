SELECT language, count(*) AS posts FROM distinct_posts WHERE language = 'in' GROUP BY language
