SELECT * FROM typed_cases
