SELECT customerid, stockcode, invoiced_at::DATE AS day
FROM normalized_lines
WHERE customerid IS NOT NULL AND quantity > 0 AND invoiced_at IS NOT NULL
