SELECT date_trunc('hour', shared_at) AS hour_start,
       count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay BETWEEN 0 AND 600000000) AS on_time,
       count(*) FILTER (delay > 600000000) AS late,
       max(delay) / 1000000 AS max_delay_seconds
FROM (SELECT *, epoch_us(arrived_at) - epoch_us(shared_at) AS delay FROM parsed_messages)
WHERE shared_at IS NOT NULL
GROUP BY ALL
