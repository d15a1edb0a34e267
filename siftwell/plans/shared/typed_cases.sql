-- The case file with its types.
SELECT nullif(iso_code, '') AS iso_code,
       nullif(continent, '') AS continent,
       nullif(location, '') AS location,
       try_cast(regexp_extract(date, '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
       try_cast(regexp_extract(total_cases, '^(-?\d+)([.]\d+)?$', 1) AS BIGINT) AS total_cases,
       try_cast(regexp_extract(new_cases, '^(-?\d+)([.]\d+)?$', 1) AS BIGINT) AS new_cases,
       try_cast(regexp_extract(total_deaths, '^(-?\d+)([.]\d+)?$', 1) AS BIGINT) AS total_deaths,
       try_cast(regexp_extract(new_deaths, '^(-?\d+)([.]\d+)?$', 1) AS BIGINT) AS new_deaths,
       try_cast(regexp_extract(total_cases_per_million, '^-?\d+([.]\d+)?$') AS DOUBLE)
           AS total_cases_per_million,
       try_cast(regexp_extract(new_cases_per_million, '^-?\d+([.]\d+)?$') AS DOUBLE)
           AS new_cases_per_million,
       try_cast(regexp_extract(total_deaths_per_million, '^-?\d+([.]\d+)?$') AS DOUBLE)
           AS total_deaths_per_million,
       try_cast(regexp_extract(new_deaths_per_million, '^-?\d+([.]\d+)?$') AS DOUBLE)
           AS new_deaths_per_million,
       try_cast(regexp_extract(new_tests, '^(-?\d+)([.]\d+)?$', 1) AS BIGINT) AS new_tests,
       try_cast(regexp_extract(total_tests, '^(-?\d+)([.]\d+)?$', 1) AS BIGINT) AS total_tests,
       try_cast(regexp_extract(total_tests_per_thousand, '^-?\d+([.]\d+)?$') AS DOUBLE)
           AS total_tests_per_thousand,
       try_cast(regexp_extract(new_test_per_thousand, '^-?\d+([.]\d+)?$') AS DOUBLE)
           AS new_test_per_thousand,
       try_cast(regexp_extract(new_tests_smoothed, '^-?\d+([.]\d+)?$') AS DOUBLE)
           AS new_tests_smoothed,
       try_cast(regexp_extract(new_tests_smoothed_per_thousand, '^-?\d+([.]\d+)?$') AS DOUBLE)
           AS new_tests_smoothed_per_thousand,
       nullif(tests_units, '') AS tests_units,
       try_cast(regexp_extract(stringency_index, '^-?\d+([.]\d+)?$') AS DOUBLE) AS stringency_index,
       try_cast(regexp_extract(population, '^(-?\d+)([.]\d+)?$', 1) AS BIGINT) AS population,
       try_cast(regexp_extract(population_density, '^-?\d+([.]\d+)?$') AS DOUBLE)
           AS population_density,
       try_cast(regexp_extract(median_age, '^-?\d+([.]\d+)?$') AS DOUBLE) AS median_age,
       try_cast(regexp_extract(aged_65_older, '^-?\d+([.]\d+)?$') AS DOUBLE) AS aged_65_older,
       try_cast(regexp_extract(aged_70_older, '^-?\d+([.]\d+)?$') AS DOUBLE) AS aged_70_older,
       try_cast(regexp_extract(gdp_per_capita, '^-?\d+([.]\d+)?$') AS DOUBLE) AS gdp_per_capita,
       try_cast(regexp_extract(extreme_poverty, '^-?\d+([.]\d+)?$') AS DOUBLE) AS extreme_poverty,
       try_cast(regexp_extract(cardiovasc_death_rate, '^-?\d+([.]\d+)?$') AS DOUBLE)
           AS cardiovasc_death_rate,
       try_cast(regexp_extract(diabetes_prevalence, '^-?\d+([.]\d+)?$') AS DOUBLE)
           AS diabetes_prevalence,
       try_cast(regexp_extract(female_smokers, '^-?\d+([.]\d+)?$') AS DOUBLE) AS female_smokers,
       try_cast(regexp_extract(male_smokers, '^-?\d+([.]\d+)?$') AS DOUBLE) AS male_smokers,
       try_cast(regexp_extract(handwashing_facilities, '^-?\d+([.]\d+)?$') AS DOUBLE)
           AS handwashing_facilities,
       try_cast(regexp_extract(hospital_beds_per_thousand, '^-?\d+([.]\d+)?$') AS DOUBLE)
           AS hospital_beds_per_thousand,
       try_cast(regexp_extract(life_expectancy, '^-?\d+([.]\d+)?$') AS DOUBLE) AS life_expectancy
FROM case_reports
