-- The invoice lines as they read from CSV, where empty text is null.
SELECT nullif(COLUMNS(* EXCLUDE (quantity, customerid)), ''), quantity, customerid FROM invoice_lines
