WITH mentions AS (
    SELECT DISTINCT date, regexp_replace(username, '(?s)^b''(.*)''$', '\1'), urls FROM published_fields
),
totals AS (
    SELECT regexp_extract(urls, '/track/([A-Za-z0-9]+)', 1) AS id, count(*) AS total
    FROM mentions GROUP BY id
)
SELECT id, artists, name, coalesce(total, 0) AS total FROM cleaned_catalog LEFT JOIN totals USING (id)
