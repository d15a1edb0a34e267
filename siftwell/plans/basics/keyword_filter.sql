SELECT id, full_text FROM api_posts
WHERE full_text ILIKE '%tunes%' AND full_text ILIKE '%com%' AND full_text ILIKE '%track%'
