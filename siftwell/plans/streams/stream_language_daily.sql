SELECT day, language, count(*) AS posts FROM distinct_posts GROUP BY day, language
