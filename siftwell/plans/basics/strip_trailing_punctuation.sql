SELECT description AS raw, regexp_replace(description, '[.,]$', '') AS result FROM invoice_lines
