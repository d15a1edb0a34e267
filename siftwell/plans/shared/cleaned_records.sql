-- The collector's records, cleaned.
SELECT nullif(date, '') AS date,
       regexp_replace(nullif(tweet, ''), '[^\p{L}\p{N}\p{P}\p{Z}]', '', 'g') AS tweet,
       regexp_replace(nullif(username, ''), '(?s)^b''(.*)''$', '\1') AS username,
       translate(nullif(all_hashtags, ''), '[]''', '') AS all_hashtags,
       nullif(followers, '') AS followers,
       nullif(languange, '') AS language,
       make_timestamp(epoch_us(run_at)) AS run_at
FROM scraped_posts
