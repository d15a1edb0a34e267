SELECT r.invoiceno, r.stockcode, r.customerid, r.quantity, r.invoiced_at AS returned_at,
       p.invoiceno AS purchase_invoiceno, p.invoiced_at AS purchased_at,
       p.quantity AS purchase_quantity
FROM (SELECT *, row_number() OVER () AS line FROM sales WHERE quantity < 0) r
LEFT JOIN (SELECT * FROM sales WHERE quantity > 0) p
  ON p.customerid = r.customerid AND p.stockcode = r.stockcode AND p.invoiced_at <= r.invoiced_at
QUALIFY row_number() OVER (
    PARTITION BY r.line ORDER BY p.invoiced_at DESC, p.invoiceno DESC NULLS LAST, p.quantity DESC) = 1
