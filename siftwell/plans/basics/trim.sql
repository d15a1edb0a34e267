SELECT description AS raw, trim(description, ' ') AS result FROM invoice_lines
