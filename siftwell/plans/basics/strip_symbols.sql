SELECT tweet AS raw, regexp_replace(tweet, '[^\p{L}\p{N}\p{P}\p{Z}]', '', 'g') AS result
FROM scraped_posts
