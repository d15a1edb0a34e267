SELECT username AS raw, regexp_replace(username, '(?s)^b''(.*)''$', '\1') AS result FROM scraped_posts
