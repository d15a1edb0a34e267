SELECT date, username, language, tweet, all_hashtags, followers
FROM cleaned_records
QUALIFY row_number() OVER (
    PARTITION BY date, username, language ORDER BY tweet, all_hashtags, followers) = 1
