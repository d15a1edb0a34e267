SELECT id, regexp_extract_all(full_text, '#([\p{L}\p{N}_]+)', 1) AS hashtags,
       CASE WHEN full_text IS NOT NULL
            THEN coalesce(list_aggregate(hashtags, 'string_agg', '_'), '') END AS label
FROM latest_posts
