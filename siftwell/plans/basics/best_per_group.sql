SELECT date, location, new_cases FROM typed_cases WHERE new_cases IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date ORDER BY new_cases DESC, location) = 1
