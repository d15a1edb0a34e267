SELECT stockcode, sum(quantity)::BIGINT AS quantity
FROM sales GROUP BY stockcode ORDER BY 2 NULLS FIRST, stockcode LIMIT 10
