WITH outcomes AS (
    SELECT file_name,
           CASE WHEN t.location IS NULL OR t.date IS NULL THEN 'rejected'
                WHEN w.location IS NULL THEN 'superseded'
                WHEN d.location IS NULL THEN 'inserted'
                WHEN [w.total_cases, w.new_cases, w.total_deaths, w.new_deaths] IS DISTINCT FROM
                     [d.total_cases, d.new_cases, d.total_deaths, d.new_deaths] THEN 'changed'
                ELSE 'confirmed' END AS outcome,
           coalesce(w.new_cases, 0) - coalesce(d.new_cases, 0) AS added
    FROM case_file_lines
    LEFT JOIN typed_case_lines t USING (file_name, line_no)
    LEFT JOIN latest_revisions w USING (file_name, line_no)
    LEFT JOIN daily_cases d ON d.location = w.location AND d.date = w.date
    WHERE line_no <> 1
)
SELECT file_name AS source_file, count(*) AS lines,
       count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'superseded') AS superseded,
       count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome = 'changed') AS changed,
       count(*) FILTER (outcome = 'confirmed') AS confirmed,
       sum(added)::BIGINT AS new_cases_added
FROM outcomes GROUP BY file_name
