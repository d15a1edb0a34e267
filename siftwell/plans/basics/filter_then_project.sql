SELECT country, quantity FROM invoice_lines WHERE invoiceno LIKE 'C%'
