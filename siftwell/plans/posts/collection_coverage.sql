SELECT day, count(*) AS found, count(*) FILTER (best <= 1000) AS exported, exported / found AS coverage
FROM (
    SELECT make_timestamp(epoch_us(min(created_at)))::DATE AS day, min(position) AS best
    FROM found_by_run GROUP BY id
)
GROUP BY day
