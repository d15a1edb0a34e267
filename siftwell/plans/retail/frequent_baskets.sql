WITH RECURSIVE total AS (SELECT count(DISTINCT invoiceno) AS n FROM basket_items),
holders (invoiceno, stockcodes) AS (
    SELECT DISTINCT invoiceno, []::VARCHAR[] FROM basket_items
    UNION ALL
    SELECT invoiceno, list_append(stockcodes, stockcode)
    FROM holders JOIN basket_items USING (invoiceno)
    WHERE stockcode > coalesce(stockcodes[-1], '')
    QUALIFY count(*) OVER (PARTITION BY stockcodes, stockcode)
            >= (SELECT greatest(5, n / 200) FROM total)
)
SELECT stockcodes, len(stockcodes)::INT AS set_size, count(*) AS baskets,
       count(*) / (SELECT n FROM total) AS support
FROM holders WHERE len(stockcodes) >= 2 GROUP BY stockcodes
