WITH daily AS (SELECT day, tag, count(*) AS posts FROM post_tags WHERE day IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT d.day, d.tag, d.posts, coalesce(sum(p.posts), 0)::BIGINT AS prior_posts
    FROM daily d LEFT JOIN daily p ON p.tag = d.tag AND p.day BETWEEN d.day - 7 AND d.day - 1
    GROUP BY ALL
)
SELECT *, 7 * posts / (prior_posts + 1) AS lift
FROM compared
WHERE posts >= 3 AND 7 * posts >= 3 * (prior_posts + 1)
  AND day >= (SELECT min(day) + 7 FROM distinct_posts)
