WITH times AS MATERIALIZED {{parse_dates}}, cells AS (
    SELECT p.row_id IN (SELECT row_id FROM {{clean_profiles}}) AS is_kept, unnest([
        {column_name: 'gender', value: gender, obeys: gender IN ('male', 'female', 'brand')},
        {column_name: 'fav_number', value: p.fav_number, obeys: coalesce(NOT isnan(n.fav_number), false)},
        {column_name: 'tweet_count', value: p.tweet_count, obeys: coalesce(NOT isnan(n.tweet_count), false)},
        {column_name: 'link_color', value: p.link_color, obeys: link_valid},
        {column_name: 'sidebar_color', value: p.sidebar_color, obeys: sidebar_valid},
        {column_name: 'created', value: created, obeys: a.swapped_at IS NOT NULL},
        {column_name: 'tweet_created', value: tweet_created, obeys: t.swapped_at IS NOT NULL},
        {column_name: 'text', value: text, obeys: true},
        {column_name: 'description', value: description, obeys: true},
        {column_name: 'user_timezone', value: user_timezone, obeys: true}], recursive := true)
    FROM raw_profiles p
    JOIN {{cast_counts}} n ON n.row_id = p.row_id
    JOIN {{decode_colors}} c ON c.row_id = p.row_id
    JOIN times a ON a.row_id = p.row_id AND a.date_column = 'created'
    JOIN times t ON t.row_id = p.row_id AND t.date_column = 'tweet_created'
)
SELECT column_name,
       count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(*) FILTER (WHERE value = '') AS n_empty,
       count(DISTINCT value) AS n_distinct,
       count(*) FILTER (WHERE value <> '' AND NOT obeys) AS n_malformed,
       count(*) FILTER (WHERE is_kept AND column_name NOT IN ('text', 'description')
                              AND (value IS NULL OR value = '' OR NOT obeys)) AS n_defaulted
FROM cells GROUP BY column_name
