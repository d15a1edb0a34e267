WITH split AS (
    SELECT body.*, header.line AS header,
           [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(',' || body.line, ',("(?:[^"]|"")*"|[^,"]*)', 1)] AS fields
    FROM post_file_lines body
    LEFT JOIN post_file_lines header ON header.file_name = body.file_name AND header.line_no = 1
    WHERE body.line_no <> 1
),
judged AS (
    SELECT file_name, line_no,
           CASE WHEN line = '' THEN 'blank'
                WHEN line = header THEN 'header'
                WHEN NOT regexp_full_match(',' || line, '(,("([^"]|"")*"|[^,"]*))+') THEN 'bad_quotes'
                WHEN len(fields) <> 6 THEN 'wrong_width'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN fields END AS record
    FROM split
)
SELECT file_name, line_no, status, record[1] AS date, record[2] AS tweet, record[3] AS username,
       record[4] AS all_hashtags, record[5] AS followers, record[6] AS language
FROM judged
