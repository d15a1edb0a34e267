SELECT run_at, language, count(*) AS records FROM cleaned_records GROUP BY run_at, language
