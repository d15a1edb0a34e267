SELECT tweet AS raw, regexp_extract_all(tweet, '#([\p{L}\p{N}_]+)', 1) AS result FROM scraped_posts
