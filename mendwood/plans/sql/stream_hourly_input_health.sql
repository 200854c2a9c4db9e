SELECT date_trunc('hour', timezone('UTC', observed_at)) AS hour_start, count(*) AS n_rows,
       count(*) FILTER (WHERE received_at > observed_at + INTERVAL 1 HOUR) AS n_late,
       count(*) FILTER (WHERE gender IN ('male', 'female', 'brand')) AS n_labelled,
       count(*) FILTER (WHERE row_id IN (SELECT row_id FROM {{scorable_feed}})) AS n_scorable,
       count(*) FILTER (WHERE is_unseen) AS n_unseen_zone
FROM (SELECT DISTINCT * FROM profile_feed) JOIN {{index_time_zones}} USING (row_id)
WHERE observed_at IS NOT NULL GROUP BY hour_start
