SELECT id, coalesce(total, 0) AS total
FROM track_catalog
LEFT JOIN (
    SELECT id_song AS id, count(*) AS total FROM parsed_messages WHERE id_song <> '' GROUP BY id_song
) USING (id)
