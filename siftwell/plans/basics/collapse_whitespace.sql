SELECT description AS raw, regexp_replace(description, '[ \t\n\x0B\f\r]+', ' ', 'g') AS result
FROM invoice_lines
