WITH mentions AS (
    SELECT id_song AS id, min(arrived_at) < TIMESTAMP '2020-12-01 01:00:00' AS scheduled
    FROM parsed_messages GROUP BY date, username, urls, id_song
)
SELECT id, count(*) FILTER (scheduled) AS batch_total,
       count(*) FILTER (NOT scheduled) AS recent_total, count(scheduled) AS total
FROM (SELECT DISTINCT id FROM track_catalog WHERE id <> '') LEFT JOIN mentions USING (id)
GROUP BY id
