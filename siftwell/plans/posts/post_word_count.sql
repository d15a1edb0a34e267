SELECT word, count(*) AS occurrences, count(DISTINCT id) AS posts
FROM (
    SELECT id, unnest(regexp_extract_all(full_text, '[^ \t\n\x0B\f\r]+')) AS word
    FROM latest_posts WHERE retweeted_status IS NULL
)
GROUP BY word
