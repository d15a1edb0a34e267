SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(tweet, '[^ \t\n\x0B\f\r]+')) AS word FROM scraped_posts)
GROUP BY word
