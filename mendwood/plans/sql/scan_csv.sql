SELECT upload_id,
       nullif(fields[list_position(header, 'gender')], '') AS gender,
       nullif(fields[list_position(header, 'fav_number')], '') AS fav_number,
       nullif(fields[list_position(header, 'link_color')], '') AS link_color,
       nullif(fields[list_position(header, 'sidebar_color')], '') AS sidebar_color,
       nullif(fields[list_position(header, 'text')], '') AS text,
       nullif(fields[list_position(header, 'tweet_count')], '') AS tweet_count,
       nullif(fields[list_position(header, 'created')], '') AS created,
       nullif(fields[list_position(header, 'tweet_created')], '') AS tweet_created,
       nullif(fields[list_position(header, 'user_timezone')], '') AS user_timezone,
       nullif(fields[list_position(header, 'description')], '') AS description
FROM {{upload_records}}
WHERE record_no > 1
