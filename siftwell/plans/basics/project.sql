SELECT location, date, new_cases FROM case_reports
