WITH totals AS (
    SELECT country, date_trunc('month', invoiced_at)::DATE AS month, description,
           sum(quantity)::BIGINT AS quantity
    FROM sales
    WHERE country IS NOT NULL AND description IS NOT NULL AND invoiced_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, (row_number() OVER (
    PARTITION BY country, month ORDER BY quantity DESC, description))::INT AS position
FROM totals WHERE quantity > 0
QUALIFY position <= 5
