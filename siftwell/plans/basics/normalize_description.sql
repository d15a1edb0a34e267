SELECT description AS raw,
       regexp_replace(
           regexp_replace(
               trim(upper(replace(description, 'ß', 'ss')), ' '), '[ \t\n\x0B\f\r]+', ' ', 'g'),
           '[.,]$', '') AS result
FROM invoice_lines
