-- The slots of the rows `encoded`, from their `encoded_counts`, the rows `fitted_on` and the fitted `weights`.
WITH zones AS MATERIALIZED (
    SELECT user_timezone, row_number() OVER (ORDER BY count(*) DESC, user_timezone) - 1 AS zone_index
    FROM fitted_on GROUP BY user_timezone
)
SELECT row_id, unnest([0, 1, 2] || range(2003, 2014))::INT AS slot,
       unnest([link_color, sidebar_color, tweet_count, coalesce(zone_index, (SELECT count(*) FROM zones)),
               tweet_created_day_of_week, tweet_created_month_of_year, tweet_created_hour_of_day,
               tweet_created_epoch, tweet_created_day_of_year,
               account_created_month_of_year, account_created_hour_of_day, account_created_epoch,
               account_created_day_of_year, account_created_day_of_week]) AS slot_value
FROM encoded LEFT JOIN zones USING (user_timezone)
UNION ALL
SELECT row_id, bucket_no + CASE text_column WHEN 'text' THEN 3 ELSE 1003 END, term_count * idf
FROM encoded JOIN encoded_counts USING (row_id) JOIN weights USING (text_column, bucket_no)
WHERE idf <> 0
