-- The original posts with the default hashtag that each collection run finds, newest first.
WITH local AS (
    SELECT *, make_timestamp(epoch_us(fetched_at)) + INTERVAL 7 HOUR AS clock FROM api_posts
),
fetched AS (
    SELECT *, date_trunc('day', clock) + to_hours(CASE
        WHEN hour(clock) >= 22 THEN 22 WHEN hour(clock) >= 17 THEN 17
        WHEN hour(clock) >= 12 THEN 12 WHEN hour(clock) >= 8 THEN 8 ELSE -2 END - 7) AS run_at
    FROM local
    QUALIFY row_number() OVER (PARTITION BY run_at, id ORDER BY fetched_at DESC) = 1
)
SELECT *, row_number() OVER (
    PARTITION BY run_at ORDER BY created_at DESC NULLS LAST, id DESC) AS position
FROM fetched
WHERE retweeted_status IS NULL
  AND list_contains([lower(entity.text) FOR entity IN entities.hashtags], 'covid19')
