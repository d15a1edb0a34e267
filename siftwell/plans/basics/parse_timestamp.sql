SELECT invoicedate AS raw,
       CASE WHEN regexp_full_match(invoicedate, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
            THEN try_strptime(invoicedate, '%m/%d/%Y %H:%M') END AS result
FROM invoice_lines
