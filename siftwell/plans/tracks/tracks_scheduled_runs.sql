WITH span AS (
    SELECT greatest(max(arrived_at), TIMESTAMP '2020-10-01') AS last_arrival FROM parsed_messages
),
runs AS (
    SELECT run_at
    FROM span,
         generate_series(TIMESTAMP '2020-10-01 01:00:00', last_arrival + INTERVAL 32 DAY, INTERVAL 1 DAY)
             AS days(run_at)
    WHERE day(run_at) <= 3
    QUALIFY coalesce(lag(run_at) OVER (ORDER BY run_at) <= last_arrival, true)
),
seen AS (
    SELECT DISTINCT run_at, date, username, urls, id_song
    FROM runs JOIN parsed_messages ON arrived_at < run_at
),
leaders AS (
    SELECT run_at, count(*) AS listed, first(id_song ORDER BY total DESC, id_song) AS top_id,
           max(total) AS top_total
    FROM (SELECT run_at, id_song, count(*) AS total FROM seen GROUP BY ALL)
    WHERE id_song IN (SELECT id FROM track_catalog WHERE id <> '')
    GROUP BY run_at
)
SELECT run_at, coalesce(size, 0) AS mentions,
       coalesce(size, 0) - coalesce(lag(size) OVER (ORDER BY run_at), 0) AS new_mentions,
       coalesce(listed, 0) AS tracks, top_id, top_total
FROM runs
LEFT JOIN (SELECT run_at, count(*) AS size FROM seen GROUP BY ALL) USING (run_at)
LEFT JOIN leaders USING (run_at)
