-- Each post with each of its tags.
SELECT DISTINCT date, username, language, trim(lower(item), ' ') AS tag,
       try_cast(regexp_extract(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS day
FROM (SELECT *, unnest(string_split(all_hashtags, ',')) AS item FROM cleaned_records)
WHERE tag <> ''
