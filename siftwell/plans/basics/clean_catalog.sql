SELECT * FROM cleaned_catalog
