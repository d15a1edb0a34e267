SELECT day, (row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, tag))::INT AS position,
       tag, count(*) AS posts, count(DISTINCT username) AS authors
FROM post_tags WHERE day IS NOT NULL GROUP BY day, tag
QUALIFY position <= 10
