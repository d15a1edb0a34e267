WITH totals AS (
    SELECT date_trunc('month', shared_at)::DATE AS month, id_song AS id, count(*) AS mentions,
           count(DISTINCT nullif(username, '')) AS sharers
    FROM track_mentions
    WHERE shared_at IS NOT NULL AND id_song IN (SELECT id FROM track_catalog)
    GROUP BY ALL
),
chart AS (
    SELECT *, (row_number() OVER (PARTITION BY month ORDER BY mentions DESC, id))::INT AS position
    FROM totals QUALIFY position <= 100
)
SELECT c.*, p.position AS previous_position
FROM chart c LEFT JOIN chart p ON p.id = c.id AND p.month = c.month - INTERVAL 1 MONTH
