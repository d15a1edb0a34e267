SELECT id,
       make_timestamp(epoch_us(created_at)) AS created_at,
       replace(full_text, chr(10), ' ') AS tweet,
       "user".screen_name AS username,
       [entity.text FOR entity IN entities.hashtags] AS hashtags,
       "user".followers_count AS followers,
       lang AS language,
       retweeted_status IS NOT NULL AS is_repost
FROM api_posts
