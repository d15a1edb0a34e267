-- DuckDB turns ß into a capital ß, where the full Unicode rules give SS.
SELECT description AS raw, upper(replace(description, 'ß', 'ss')) AS result FROM invoice_lines
