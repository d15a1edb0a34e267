-- The delivered case lines, split at every comma and typed.
SELECT file_name, line_no, delivered_at,
       nullif(fields[1], '') AS iso_code,
       nullif(fields[2], '') AS continent,
       nullif(fields[3], '') AS location,
       try_cast(regexp_extract(fields[4], '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
       try_cast(regexp_extract(fields[5], '^(-?\d+)([.]\d+)?$', 1) AS BIGINT) AS total_cases,
       try_cast(regexp_extract(fields[6], '^(-?\d+)([.]\d+)?$', 1) AS BIGINT) AS new_cases,
       try_cast(regexp_extract(fields[7], '^(-?\d+)([.]\d+)?$', 1) AS BIGINT) AS total_deaths,
       try_cast(regexp_extract(fields[8], '^(-?\d+)([.]\d+)?$', 1) AS BIGINT) AS new_deaths,
       try_cast(regexp_extract(fields[9], '^-?\d+([.]\d+)?$') AS DOUBLE) AS total_cases_per_million,
       try_cast(regexp_extract(fields[10], '^-?\d+([.]\d+)?$') AS DOUBLE) AS new_cases_per_million,
       try_cast(regexp_extract(fields[11], '^-?\d+([.]\d+)?$') AS DOUBLE)
           AS total_deaths_per_million,
       try_cast(regexp_extract(fields[12], '^-?\d+([.]\d+)?$') AS DOUBLE) AS new_deaths_per_million,
       try_cast(regexp_extract(fields[13], '^(-?\d+)([.]\d+)?$', 1) AS BIGINT) AS new_tests,
       try_cast(regexp_extract(fields[14], '^(-?\d+)([.]\d+)?$', 1) AS BIGINT) AS total_tests,
       try_cast(regexp_extract(fields[15], '^-?\d+([.]\d+)?$') AS DOUBLE)
           AS total_tests_per_thousand,
       try_cast(regexp_extract(fields[16], '^-?\d+([.]\d+)?$') AS DOUBLE) AS new_test_per_thousand,
       try_cast(regexp_extract(fields[17], '^-?\d+([.]\d+)?$') AS DOUBLE) AS new_tests_smoothed,
       try_cast(regexp_extract(fields[18], '^-?\d+([.]\d+)?$') AS DOUBLE)
           AS new_tests_smoothed_per_thousand,
       nullif(fields[19], '') AS tests_units,
       try_cast(regexp_extract(fields[20], '^-?\d+([.]\d+)?$') AS DOUBLE) AS stringency_index,
       try_cast(regexp_extract(fields[21], '^(-?\d+)([.]\d+)?$', 1) AS BIGINT) AS population,
       try_cast(regexp_extract(fields[22], '^-?\d+([.]\d+)?$') AS DOUBLE) AS population_density,
       try_cast(regexp_extract(fields[23], '^-?\d+([.]\d+)?$') AS DOUBLE) AS median_age,
       try_cast(regexp_extract(fields[24], '^-?\d+([.]\d+)?$') AS DOUBLE) AS aged_65_older,
       try_cast(regexp_extract(fields[25], '^-?\d+([.]\d+)?$') AS DOUBLE) AS aged_70_older,
       try_cast(regexp_extract(fields[26], '^-?\d+([.]\d+)?$') AS DOUBLE) AS gdp_per_capita,
       try_cast(regexp_extract(fields[27], '^-?\d+([.]\d+)?$') AS DOUBLE) AS extreme_poverty,
       try_cast(regexp_extract(fields[28], '^-?\d+([.]\d+)?$') AS DOUBLE) AS cardiovasc_death_rate,
       try_cast(regexp_extract(fields[29], '^-?\d+([.]\d+)?$') AS DOUBLE) AS diabetes_prevalence,
       try_cast(regexp_extract(fields[30], '^-?\d+([.]\d+)?$') AS DOUBLE) AS female_smokers,
       try_cast(regexp_extract(fields[31], '^-?\d+([.]\d+)?$') AS DOUBLE) AS male_smokers,
       try_cast(regexp_extract(fields[32], '^-?\d+([.]\d+)?$') AS DOUBLE) AS handwashing_facilities,
       try_cast(regexp_extract(fields[33], '^-?\d+([.]\d+)?$') AS DOUBLE)
           AS hospital_beds_per_thousand,
       try_cast(regexp_extract(fields[34], '^-?\d+([.]\d+)?$') AS DOUBLE) AS life_expectancy
FROM (SELECT *, string_split(line, ',') AS fields FROM case_file_lines)
WHERE line_no <> 1 AND regexp_matches(line, '[^ \t\n\x0B\f\r]')
