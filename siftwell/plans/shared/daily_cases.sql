-- One row per location and day.
SELECT location, date, max(COLUMNS(* EXCLUDE (location, date)))
FROM typed_cases
WHERE location IS NOT NULL AND date IS NOT NULL
GROUP BY location, date
