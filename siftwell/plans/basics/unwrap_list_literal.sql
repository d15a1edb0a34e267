SELECT all_hashtags AS raw, translate(all_hashtags, '[]''', '') AS result FROM scraped_posts
