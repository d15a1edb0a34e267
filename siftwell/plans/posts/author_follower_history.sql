WITH counts AS (
    SELECT username, run_at, max(followers) AS followers
    FROM counted_records WHERE username <> '' AND followers IS NOT NULL
    GROUP BY ALL
),
stretches AS (
    SELECT *, row_number() OVER (PARTITION BY username ORDER BY run_at)
            - row_number() OVER (PARTITION BY username, followers ORDER BY run_at) AS stretch
    FROM counts
)
SELECT username, min(run_at) AS valid_from,
       lead(min(run_at)) OVER (PARTITION BY username ORDER BY min(run_at)) AS valid_to,
       max(run_at) AS last_seen_at, followers
FROM stretches
GROUP BY username, followers, stretch
