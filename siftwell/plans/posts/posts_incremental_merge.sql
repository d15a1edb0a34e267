SELECT date, username, language, min(run_at) AS first_run_at, max(run_at) AS last_run_at,
       first(followers ORDER BY run_at DESC, followers DESC NULLS LAST) AS followers
FROM counted_records
GROUP BY date, username, language
