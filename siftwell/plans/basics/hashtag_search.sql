SELECT id, created_at, full_text FROM searched_posts
