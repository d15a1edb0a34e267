SELECT id, artists, name, coalesce(total, 0) AS total
FROM cleaned_catalog
LEFT JOIN (SELECT id_song AS id, count(*) AS total FROM track_mentions GROUP BY id_song) USING (id)
