SELECT id, name, count(*) AS total, max(shared_at) AS last_shared_at
FROM track_mentions
JOIN (SELECT id, min(name) AS name FROM catalog_rows GROUP BY id) ON id = id_song
GROUP BY id, name
