-- The three fields of the message for each post that links to a track.
SELECT id,
       coalesce(strftime(make_timestamp(epoch_us(created_at)), '%Y-%m-%d %H:%M:%S'), '') AS date,
       coalesce('b''' || replace("user".screen_name, '|', '') || '''', '') AS username,
       coalesce(replace(list_aggregate(
           [link.expanded_url FOR link IN entities.urls], 'string_agg', ' '), '|', ''), '') AS urls
FROM api_posts
WHERE full_text ILIKE '%tunes%' AND full_text ILIKE '%com%' AND full_text ILIKE '%track%'
