SELECT id_song, count(*) AS mentions, count(DISTINCT nullif(username, '')) AS sharers,
       min(shared_at) AS first_shared_at, max(shared_at) AS last_shared_at
FROM track_mentions ANTI JOIN track_catalog ON id = id_song
GROUP BY id_song
