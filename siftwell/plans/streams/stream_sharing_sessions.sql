WITH pauses AS (
    SELECT *, shared_at - lag(shared_at) OVER (PARTITION BY username ORDER BY shared_at) AS pause
    FROM track_mentions WHERE shared_at IS NOT NULL AND username <> ''
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
              OVER (PARTITION BY username ORDER BY shared_at) AS session
    FROM pauses
)
SELECT username, min(shared_at) AS session_start, max(shared_at) AS session_end,
       count(*) AS mentions, count(DISTINCT id_song) AS tracks
FROM numbered GROUP BY username, session
