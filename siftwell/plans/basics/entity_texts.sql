SELECT id, hashtags AS result FROM flat_posts
