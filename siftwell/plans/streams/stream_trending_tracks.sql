WITH windows AS (
    SELECT id_song, time_bucket(INTERVAL 15 MINUTE, shared_at)
                    - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM track_mentions WHERE shared_at IS NOT NULL
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, id_song))::INT AS position,
       id_song, count(*) AS mentions
FROM windows GROUP BY window_start, id_song HAVING count(*) >= 2
QUALIFY position <= 3
