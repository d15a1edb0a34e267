SELECT ['country_month', 'country', 'month', 'total'][grouping(country, month) + 1] AS level,
       country, month, count(*) AS lines,
       count(DISTINCT invoiceno) AS invoices, count(DISTINCT customerid) AS customers,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
       coalesce(sum(-quantity) FILTER (quantity < 0), 0)::BIGINT AS units_returned
FROM (SELECT *, date_trunc('month', invoiced_at)::DATE AS month FROM sales)
GROUP BY CUBE (country, month)
HAVING count(*) > 0
