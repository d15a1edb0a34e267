-- The cleaned records with their followers as a number.
SELECT * REPLACE (
    try_cast(regexp_extract(followers, '^(-?[0-9]+)([.][0-9]+)?$', 1) AS BIGINT) AS followers)
FROM cleaned_records
