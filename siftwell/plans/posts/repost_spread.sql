WITH reposts AS (
    SELECT repost.retweeted_status.id AS original_id, original."user".screen_name AS author,
           nullif(repost."user".screen_name, '') AS reposter,
           repost."user".followers_count AS followers,
           epoch_us(repost.created_at) - epoch_us(original.created_at) AS delay
    FROM latest_posts AS repost
    LEFT JOIN latest_posts AS original ON original.id = repost.retweeted_status.id
    WHERE repost.retweeted_status.id IS NOT NULL
),
audiences AS (
    SELECT original_id, sum(followers) AS audience
    FROM (SELECT original_id, reposter, max(followers) AS followers FROM reposts GROUP BY ALL)
    WHERE reposter IS NOT NULL
    GROUP BY ALL
)
SELECT original_id, author, count(*) AS reposts, count(DISTINCT reposter) AS reposters,
       coalesce(max(audience), 0)::BIGINT AS reach,
       min(delay) / 1000000 AS first_delay_seconds, median(delay) / 1000000 AS median_delay_seconds
FROM reposts LEFT JOIN audiences USING (original_id)
GROUP BY original_id, author
