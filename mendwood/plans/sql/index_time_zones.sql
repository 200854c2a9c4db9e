WITH zones AS MATERIALIZED (
    SELECT user_timezone, row_number() OVER (ORDER BY count(*) DESC, user_timezone) - 1 AS number
    FROM {{clean_profiles}}
    GROUP BY user_timezone
)
SELECT row_id, user_timezone, coalesce(number, (SELECT count(*) FROM zones))::INT AS zone_index,
       number IS NULL AS is_unseen
FROM (SELECT DISTINCT row_id, coalesce(nullif(user_timezone, ''), 'Empty') AS user_timezone FROM profile_feed)
LEFT JOIN zones USING (user_timezone)
