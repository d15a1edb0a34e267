WITH ranking AS (
    SELECT id, artists, name, coalesce(mentions, 0) AS total
    FROM cleaned_catalog
    LEFT JOIN (SELECT id_song AS id, count(*) AS mentions FROM track_mentions GROUP BY ALL) USING (id)
)
SELECT row_number() OVER (ORDER BY total DESC, id, artists, name) AS position,
       rank() OVER (ORDER BY total DESC) AS track_rank, *
FROM ranking
ORDER BY position
