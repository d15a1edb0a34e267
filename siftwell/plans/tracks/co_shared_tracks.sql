WITH sharing AS (
    SELECT *, count(*) OVER (PARTITION BY id_song) AS sharers
    FROM (SELECT DISTINCT username, id_song FROM track_mentions WHERE username <> '')
),
pairs AS (
    SELECT a.id_song, b.id_song AS other_song, count(*) AS common_sharers,
           count(*) / (a.sharers + b.sharers - count(*)) AS jaccard
    FROM sharing a JOIN sharing b ON a.username = b.username AND a.id_song <> b.id_song
    GROUP BY a.id_song, b.id_song, a.sharers, b.sharers
    HAVING count(*) >= 2
)
SELECT *, (row_number() OVER (
    PARTITION BY id_song ORDER BY common_sharers DESC, other_song))::INT AS position
FROM pairs
QUALIFY position <= 5
