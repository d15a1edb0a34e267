SELECT DISTINCT invoiceno, stockcode
FROM invoice_lines
WHERE quantity > 0 AND invoiceno <> '' AND stockcode <> ''
