SELECT * REPLACE (make_timestamp(epoch_us(delivered_at)) AS delivered_at)
FROM (SELECT * FROM post_file_lines UNION ALL SELECT * FROM case_file_lines)
