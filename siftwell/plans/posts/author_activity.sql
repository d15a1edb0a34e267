WITH writing AS (
    SELECT username, count(*) AS posts, count(DISTINCT day) AS active_days
    FROM distinct_posts WHERE username IS NOT NULL GROUP BY username
),
main AS (
    SELECT username, language AS main_language
    FROM distinct_posts WHERE language IS NOT NULL GROUP BY username, language
    QUALIFY row_number() OVER (PARTITION BY username ORDER BY count(*) DESC, language) = 1
),
audience AS (
    SELECT username,
           first(followers ORDER BY run_at, followers DESC) AS first_followers,
           first(followers ORDER BY run_at DESC, followers DESC) AS last_followers
    FROM counted_records WHERE followers IS NOT NULL GROUP BY username
)
SELECT *, last_followers - first_followers AS follower_change
FROM writing LEFT JOIN main USING (username) LEFT JOIN audience USING (username)
