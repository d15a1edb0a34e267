SELECT full_text AS raw, regexp_extract_all(full_text, '[^ \t\n\x0B\f\r]+') AS result FROM api_posts
