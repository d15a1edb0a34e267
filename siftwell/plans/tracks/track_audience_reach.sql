WITH first_shares AS (
    SELECT id_song, username, min(shared_at) AS shared_at
    FROM track_mentions WHERE shared_at IS NOT NULL AND username <> '' GROUP BY id_song, username
),
observations AS (
    SELECT username, run_at, max(followers) AS followers
    FROM counted_records WHERE followers IS NOT NULL GROUP BY username, run_at
)
SELECT id_song, count(*) AS sharers, count(followers) AS known_sharers,
       coalesce(sum(followers), 0)::BIGINT AS reach
FROM first_shares s
ASOF LEFT JOIN observations o ON s.username = o.username AND s.shared_at >= o.run_at
GROUP BY id_song
