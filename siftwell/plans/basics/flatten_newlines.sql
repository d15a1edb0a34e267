SELECT full_text AS raw, replace(full_text, chr(10), ' ') AS result FROM api_posts
