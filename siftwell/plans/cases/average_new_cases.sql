SELECT location, avg(new_cases) AS average_new_cases FROM typed_cases GROUP BY location
