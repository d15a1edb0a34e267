SELECT * FROM cleaned_records
