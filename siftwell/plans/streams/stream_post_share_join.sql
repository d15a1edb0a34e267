SELECT p.username, posted_at, count(id_song) AS mentions,
       first(id_song ORDER BY shared_at, id_song) AS first_track
FROM (
    SELECT DISTINCT username, created_at AS posted_at
    FROM flat_posts WHERE username <> '' AND created_at IS NOT NULL
) p
LEFT JOIN track_mentions m
  ON m.username = p.username AND shared_at BETWEEN posted_at AND posted_at + INTERVAL 1 HOUR
GROUP BY p.username, posted_at
