SELECT date AS raw, try_cast(regexp_extract(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS result
FROM scraped_posts
