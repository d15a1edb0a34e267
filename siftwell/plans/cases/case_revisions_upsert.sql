SELECT location, date, total_cases, new_cases, total_deaths, new_deaths, file_name AS source_file
FROM latest_revisions
UNION ALL
SELECT location, date, total_cases, new_cases, total_deaths, new_deaths, NULL
FROM daily_cases ANTI JOIN latest_revisions USING (location, date)
