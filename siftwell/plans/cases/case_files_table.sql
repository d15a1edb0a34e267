SELECT * EXCLUDE (file_name, line_no, delivered_at) FROM typed_case_lines
