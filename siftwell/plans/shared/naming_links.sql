-- Who names whom.
SELECT DISTINCT src, lower(name) AS dst
FROM (
    SELECT lower("user".screen_name) AS src,
           unnest(regexp_extract_all(full_text, '@([A-Za-z0-9_]+)', 1)) AS name
    FROM latest_posts
)
WHERE src <> '' AND src <> lower(name)
