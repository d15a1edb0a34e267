WITH sized AS (
    SELECT msg_partition, msg_key, make_timestamp(epoch_us(arrived_at)) AS arrival,
           arrival::DATE AS day, coalesce(octet_length(value), 0) AS bytes
    FROM topic_messages
),
measured AS (
    SELECT *,
           sum(bytes) OVER (PARTITION BY msg_partition, time_bucket(INTERVAL 10 SECOND, arrival))
               AS burst,
           count(*) OVER (PARTITION BY msg_partition, day, msg_key) AS sent
    FROM sized
)
SELECT msg_partition, day, count(*) AS messages, sum(bytes)::BIGINT AS total_bytes,
       max(bytes) AS largest_bytes, max(burst)::BIGINT AS peak_bytes,
       first(msg_key ORDER BY sent DESC, msg_key) FILTER (msg_key <> '') AS top_key,
       max(sent) FILTER (msg_key <> '') AS top_key_messages
FROM measured
GROUP BY msg_partition, day
