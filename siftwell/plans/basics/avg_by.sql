SELECT location, avg(new_deaths) AS average_new_deaths FROM typed_cases GROUP BY location
