-- Each nested post as it was last fetched.
SELECT * REPLACE (make_timestamp(epoch_us(created_at)) AS created_at)
FROM api_posts
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
