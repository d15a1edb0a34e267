SELECT msg_partition, arrived_at::DATE AS day, count(*) AS landed, count(*) AS distinct_offsets,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (id_song <> '') AS with_track
FROM parsed_messages GROUP BY ALL
