SELECT invoiceno, stockcode, description, invoicedate, customerid, count(*) AS copies,
       min(quantity) AS kept_quantity,
       (sum(coalesce(quantity, 0)) - coalesce(min(quantity), 0))::BIGINT AS dropped_quantity,
       count(DISTINCT (quantity, country)) > 1 AS conflicting
FROM normalized_lines
GROUP BY invoiceno, stockcode, description, invoicedate, customerid
HAVING count(*) > 1
