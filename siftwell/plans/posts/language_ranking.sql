WITH totals AS (
    SELECT language, count(*) AS posts, count(DISTINCT username) AS authors
    FROM distinct_posts GROUP BY language
),
best AS (
    SELECT language, day, count(*) AS posts
    FROM distinct_posts WHERE day IS NOT NULL GROUP BY language, day
    QUALIFY row_number() OVER (PARTITION BY language ORDER BY count(*) DESC, day) = 1
)
SELECT t.language, t.posts, authors, t.posts / sum(t.posts) OVER () AS share,
       rank() OVER (ORDER BY t.posts DESC) AS language_rank,
       b.day AS busiest_day, b.posts AS busiest_day_posts
FROM totals t LEFT JOIN best b ON t.language IS NOT DISTINCT FROM b.language
