-- The tags that share at least two posts.
WITH totals AS (SELECT tag, count(*) AS posts FROM post_tags GROUP BY tag),
together AS (
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts
    FROM post_tags a
    JOIN post_tags b
      ON a.date IS NOT DISTINCT FROM b.date
     AND a.username IS NOT DISTINCT FROM b.username
     AND a.language IS NOT DISTINCT FROM b.language
     AND a.tag < b.tag
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT tag_a, tag_b, t.posts, a.posts AS posts_a, b.posts AS posts_b,
       t.posts / (a.posts + b.posts - t.posts) AS jaccard
FROM together t
JOIN totals a ON a.tag = tag_a
JOIN totals b ON b.tag = tag_b
