SELECT msg_partition, previous + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - previous - 1 AS missing, arrived_at AS resumed_at
FROM (
    SELECT *, lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS previous
    FROM parsed_messages
)
WHERE msg_offset - previous > 1
