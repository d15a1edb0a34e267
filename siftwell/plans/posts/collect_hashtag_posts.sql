SELECT id,
       strftime(created_at, '%Y-%m-%d %H:%M:%S') AS date,
       replace(full_text, chr(10), ' ') AS tweet,
       'b''' || "user".screen_name || '''' AS username,
       '[''' || list_aggregate([entity.text FOR entity IN entities.hashtags], 'string_agg', ''', ''')
             || ''']' AS all_hashtags,
       "user".followers_count AS followers,
       lang AS language
FROM searched_posts
