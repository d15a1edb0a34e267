SELECT * FROM flat_posts
