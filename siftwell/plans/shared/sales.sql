-- The clean invoice lines.
SELECT *
FROM normalized_lines
QUALIFY row_number() OVER (
    PARTITION BY invoiceno, stockcode, description, invoicedate, customerid
    ORDER BY quantity, country) = 1
