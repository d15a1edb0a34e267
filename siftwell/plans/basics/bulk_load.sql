SELECT * FROM invoice_rows
