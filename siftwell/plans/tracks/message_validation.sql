SELECT arrived_at::DATE AS day,
       CASE WHEN regexp_full_match(coalesce(text, ''), '[ \t\n\x0B\f\r]*') THEN 'blank'
            WHEN len(fields) < 3 THEN 'too_few_fields'
            WHEN len(fields) > 3 THEN 'too_many_fields'
            WHEN shared_at IS NULL THEN 'bad_date'
            WHEN username = '' THEN 'no_user'
            WHEN id_song = '' THEN 'no_track'
            ELSE 'ok' END AS status,
       count(*) AS messages
FROM parsed_messages GROUP BY ALL
