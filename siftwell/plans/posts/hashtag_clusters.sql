WITH RECURSIVE strong AS (SELECT * FROM tag_pairs WHERE 10 * posts >= posts_a + posts_b - posts),
links (tag, other) AS (SELECT tag_a, tag_b FROM strong UNION ALL SELECT tag_b, tag_a FROM strong),
reachable (tag, root) AS (
    SELECT DISTINCT tag, tag FROM post_tags
    UNION
    SELECT other, root FROM reachable JOIN links USING (tag) WHERE root < other
)
SELECT tag, min(root) AS cluster_tag, count(*) OVER (PARTITION BY min(root)) AS cluster_size
FROM reachable GROUP BY tag
