WITH credits AS (
    SELECT DISTINCT id, item[2:-2] AS artist
    FROM (SELECT id, unnest(regexp_extract_all(artists, '''[^'']*''|"[^"]*"')) AS item
          FROM track_catalog)
    WHERE id <> '' AND artist <> ''
),
totals AS (SELECT id_song AS id, count(*) AS total FROM track_mentions GROUP BY id_song)
SELECT artist, count(*) AS tracks, coalesce(sum(total), 0)::BIGINT AS mentions,
       first(id ORDER BY total DESC, id) FILTER (total > 0) AS top_track
FROM credits LEFT JOIN totals USING (id)
GROUP BY artist
