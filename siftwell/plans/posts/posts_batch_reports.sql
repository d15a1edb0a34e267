SELECT 'language_total' AS report, language, NULL::DATE AS day, count(*) AS posts
FROM distinct_posts WHERE language = 'in' GROUP BY language
UNION ALL
(SELECT 'top_language', language, NULL, count(*)
 FROM distinct_posts GROUP BY language ORDER BY count(*) DESC, language LIMIT 1)
UNION ALL
(SELECT 'busiest_day', language, day, count(*)
 FROM distinct_posts WHERE language = 'en' GROUP BY language, day ORDER BY count(*) DESC, day LIMIT 1)
