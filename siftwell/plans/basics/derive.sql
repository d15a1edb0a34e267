SELECT *, invoiceno LIKE 'C%' AS is_credit_note, quantity < 0 AS is_return FROM invoice_lines
