-- Every message with its fields. DuckDB puts ? for an invalid byte where the library puts U+FFFD.
SELECT msg_partition, msg_offset, make_timestamp(epoch_us(arrived_at)) AS arrived_at, text, fields,
       fields[1] AS date,
       regexp_replace(fields[2], '(?s)^b''(.*)''$', '\1') AS username,
       fields[3] AS urls,
       regexp_extract(fields[3], '/track/([A-Za-z0-9]+)', 1) AS id_song,
       CASE WHEN regexp_full_match(fields[1], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(fields[1], '%Y-%m-%d %H:%M:%S') END AS shared_at
FROM (
    SELECT *, decode(value, 'replace') AS text, string_split(text, '|') AS fields
    FROM topic_messages
)
