SELECT time_bucket(INTERVAL 10 SECOND, arrived_at) AS window_start, word, count(*) AS occurrences
FROM (
    SELECT arrived_at, unnest(regexp_extract_all(text, '[^ \t\n\x0B\f\r]+')) AS word
    FROM parsed_messages
)
GROUP BY ALL
