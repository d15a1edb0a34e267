-- The newest original posts with the default hashtag.
SELECT *
FROM latest_posts
WHERE retweeted_status IS NULL
  AND list_contains([lower(entity.text) FOR entity IN entities.hashtags], 'covid19')
ORDER BY created_at DESC NULLS LAST, id DESC
LIMIT 1000
