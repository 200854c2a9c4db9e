SELECT row_id, date_column, reading,
       coalesce(epoch_ms(instant), 0) AS epoch,
       coalesce(hour(instant), 0)::INT AS hour_of_day,
       coalesce(month(instant) - 1, 0)::INT AS month_of_year,
       coalesce(dayofweek(instant) + 1, 0)::INT AS day_of_week,
       coalesce(dayofyear(instant), 0)::INT AS day_of_year
FROM (SELECT *, unnest(['swapped', 'calendar']) AS reading, unnest([swapped_at, calendar_at]) AS instant
      FROM {{parse_dates}})
