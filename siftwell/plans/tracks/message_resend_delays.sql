SELECT hours_apart, count(*) AS mentions, sum(copies - 1)::BIGINT AS extra_copies
FROM (
    SELECT count(*) AS copies,
           (epoch_us(max(arrived_at)) - epoch_us(min(arrived_at))) // 3600000000 AS hours_apart
    FROM parsed_messages WHERE id_song <> '' GROUP BY date, username, urls
)
WHERE copies > 1
GROUP BY hours_apart
