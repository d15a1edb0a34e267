-- Every invoice line, cleaned but not deduplicated.
SELECT nullif(invoiceno, '') AS invoiceno,
       nullif(stockcode, '') AS stockcode,
       regexp_replace(
           regexp_replace(
               trim(upper(replace(nullif(description, ''), 'ß', 'ss')), ' '),
               '[ \t\n\x0B\f\r]+', ' ', 'g'),
           '[.,]$', '') AS description,
       nullif(invoicedate, '') AS invoicedate,
       customerid,
       quantity,
       nullif(country, '') AS country,
       CASE WHEN regexp_full_match(invoicedate, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
            THEN try_strptime(invoicedate, '%m/%d/%Y %H:%M') END AS invoiced_at
FROM invoice_lines
