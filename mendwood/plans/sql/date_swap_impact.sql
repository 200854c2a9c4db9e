WITH fields AS MATERIALIZED (
    SELECT row_id, date_column, reading,
           unnest(['epoch', 'hour_of_day', 'month_of_year', 'day_of_week', 'day_of_year']) AS feature,
           unnest([epoch, hour_of_day, month_of_year, day_of_week, day_of_year]) AS value
    FROM {{calendar_features}}
    WHERE row_id IN (SELECT row_id FROM {{clean_profiles}})
), compared AS (
    SELECT row_id, date_column, feature, min(value) <> max(value) AS differs FROM fields GROUP BY ALL
)
SELECT date_column, feature, count(*) AS n_rows, count(*) FILTER (WHERE differs) AS n_changed,
       n_changed / n_rows AS changed_share,
       count(*) FILTER (WHERE swapped_at IS NOT NULL AND calendar_at IS NULL) AS n_only_swapped
FROM compared JOIN {{parse_dates}} USING (row_id, date_column)
GROUP BY date_column, feature
