WITH numbers AS (
    SELECT row_id, TRY_CAST(regexp_extract(COLUMNS(['fav_number', 'tweet_count']),
        '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)[[:space:]]*$', 1) AS DOUBLE)
    FROM raw_profiles
)
SELECT row_id, fav_number, tweet_count, coalesce(NOT isnan(fav_number) AND NOT isnan(tweet_count), false) AS is_usable
FROM numbers
