SELECT row_id, user_timezone, link_color, tweet_created_epoch AS epoch, tweet_created_hour_of_day AS hour_of_day,
       tweet_created_month_of_year AS month_of_year, tweet_created_day_of_week AS day_of_week,
       tweet_created_day_of_year AS day_of_year
FROM {{converted_profiles}}
WHERE reading = 'swapped'
