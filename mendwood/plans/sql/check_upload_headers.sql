WITH files AS (
    SELECT upload_id, coalesce(any_value(header), []) AS names,
           count(*) FILTER (WHERE record_no > 1) AS n_records,
           count(*) FILTER (WHERE len(fields) < len(header)) AS n_short,
           count(*) FILTER (WHERE len(fields) > len(header)) AS n_wide
    FROM upload_files LEFT JOIN {{upload_records}} USING (upload_id)
    GROUP BY upload_id
)
SELECT upload_id, len(names)::INT AS n_header_fields, n_records, n_short, n_wide,
       coalesce(array_to_string(list_filter(
           ['created', 'description', 'fav_number', 'gender', 'link_color', 'sidebar_color', 'text', 'tweet_count',
            'tweet_created', 'user_timezone'],
           lambda name: NOT list_contains(names, name)), ','), '') AS missing_columns,
       missing_columns = '' AS is_accepted
FROM files
