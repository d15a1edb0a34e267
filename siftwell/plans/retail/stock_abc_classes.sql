WITH totals AS (
    SELECT stockcode, sum(quantity)::BIGINT AS quantity
    FROM sales WHERE stockcode IS NOT NULL GROUP BY stockcode HAVING sum(quantity) > 0
),
ranked AS (
    SELECT *, row_number() OVER best_first AS position,
           (sum(quantity) OVER best_first)::BIGINT AS cumulative_quantity,
           sum(quantity) OVER () AS total
    FROM totals WINDOW best_first AS (ORDER BY quantity DESC, stockcode)
)
SELECT * EXCLUDE (total),
       CASE WHEN 100 * (cumulative_quantity - quantity) < 80 * total THEN 'A'
            WHEN 100 * (cumulative_quantity - quantity) < 95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
