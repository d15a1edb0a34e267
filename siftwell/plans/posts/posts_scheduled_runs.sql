WITH exports AS (SELECT * FROM found_by_run WHERE position <= 1000),
entries AS (
    SELECT floor(epoch(created_at)), "user".screen_name, nullif(lang, '') AS language,
           min(run_at) AS added_at
    FROM exports GROUP BY ALL
),
runs AS (SELECT run_at, count(*) AS exported FROM exports GROUP BY run_at),
standings AS (
    SELECT run_at, exported, language, count(*) AS posts, count(*) FILTER (added_at = run_at) AS added
    FROM runs JOIN entries ON added_at <= run_at
    GROUP BY ALL
)
SELECT run_at, exported,
       (sum(added) OVER (PARTITION BY run_at))::BIGINT AS new_posts,
       (sum(posts) OVER (PARTITION BY run_at))::BIGINT AS snapshot_posts,
       language AS top_language,
       posts AS top_language_posts
FROM standings
QUALIFY row_number() OVER (PARTITION BY run_at ORDER BY posts DESC, language) = 1
