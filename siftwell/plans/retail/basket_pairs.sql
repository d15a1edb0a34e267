WITH totals AS (SELECT stockcode, count(*) AS baskets FROM basket_items GROUP BY stockcode),
together AS (
    SELECT a.stockcode AS stock_a, b.stockcode AS stock_b, count(*) AS baskets
    FROM basket_items a JOIN basket_items b ON a.invoiceno = b.invoiceno AND a.stockcode < b.stockcode
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT stock_a, stock_b, t.baskets, a.baskets AS baskets_a, b.baskets AS baskets_b,
       t.baskets / a.baskets AS confidence,
       t.baskets * (SELECT count(DISTINCT invoiceno) FROM basket_items) / (a.baskets * b.baskets) AS lift
FROM together t
JOIN totals a ON a.stockcode = stock_a
JOIN totals b ON b.stockcode = stock_b
