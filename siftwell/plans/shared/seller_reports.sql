-- The five best- and worst-seller reports.
WITH item AS (
    SELECT description, sum(quantity) FROM sales GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 LIMIT 1
),
stock AS (
    SELECT stockcode, sum(quantity) FROM sales GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 LIMIT 1
),
of_item AS (SELECT s.* FROM sales s JOIN item i ON s.description IS NOT DISTINCT FROM i.description),
of_stock AS (SELECT s.* FROM sales s JOIN stock k ON s.stockcode IS NOT DISTINCT FROM k.stockcode),
reports (report, winner, quantity) AS (
    SELECT 'top_item', * FROM item
    UNION ALL SELECT 'top_stock', * FROM stock
    UNION ALL (SELECT 'top_day', invoiced_at::DATE::VARCHAR, sum(quantity)
               FROM of_stock GROUP BY 2 ORDER BY 3 DESC NULLS LAST, 2 LIMIT 1)
    UNION ALL (SELECT 'top_country', country, sum(quantity)
               FROM of_stock GROUP BY 2 ORDER BY 3 DESC NULLS LAST, 2 LIMIT 1)
    UNION ALL (SELECT 'lowest_country', country, sum(quantity)
               FROM of_item GROUP BY 2 ORDER BY 3 NULLS FIRST, 2 LIMIT 1)
)
SELECT report, winner, quantity::BIGINT AS quantity FROM reports
