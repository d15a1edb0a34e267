SELECT * FROM catalog_rows
