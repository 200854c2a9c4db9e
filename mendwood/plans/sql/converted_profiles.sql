-- Every profile with all values converted, once per date reading. No row is dropped yet.
WITH fields AS MATERIALIZED {{calendar_features}}
SELECT p.row_id, p.gender, n.fav_number, c.link_color, c.sidebar_color, p.text, n.tweet_count, p.created,
       p.tweet_created, coalesce(nullif(p.user_timezone, ''), 'Empty') AS user_timezone, p.description,
       a.epoch AS account_created_epoch, a.hour_of_day AS account_created_hour_of_day,
       a.month_of_year AS account_created_month_of_year, a.day_of_week AS account_created_day_of_week,
       a.day_of_year AS account_created_day_of_year,
       t.epoch AS tweet_created_epoch, t.hour_of_day AS tweet_created_hour_of_day,
       t.month_of_year AS tweet_created_month_of_year, t.day_of_week AS tweet_created_day_of_week,
       t.day_of_year AS tweet_created_day_of_year,
       a.reading,
       coalesce(p.gender IN ('male', 'female', 'brand'), false) AS is_labelled,
       n.is_usable AND (p.text || p.description || p.created || p.tweet_created) IS NOT NULL AS is_scorable
FROM raw_profiles p
JOIN {{cast_counts}} n ON n.row_id = p.row_id
JOIN {{decode_colors}} c ON c.row_id = p.row_id
JOIN fields a ON a.row_id = p.row_id AND a.date_column = 'created'
JOIN fields t ON t.row_id = p.row_id AND t.date_column = 'tweet_created' AND t.reading = a.reading
