SELECT *
FROM typed_case_lines
WHERE location IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY location, date ORDER BY delivered_at DESC, file_name DESC, line_no DESC) = 1
