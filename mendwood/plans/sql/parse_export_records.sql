WITH split AS (
    SELECT file_id, line_no,
           CASE WHEN regexp_full_match(record || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),)+') THEN list_transform(
               regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')) END AS fields
    FROM {{repair_export_files}}
    WHERE split_part(record, ',', 1) <> 'row_id'
)
SELECT file_id, line_no,
       CASE WHEN fields IS NULL THEN 'bad_quotes' WHEN len(fields) > 26 THEN 'wide' ELSE 'ok' END AS status,
       fields[8] AS gender, fields[12] AS fav_number, fields[14] AS link_color, fields[15] AS sidebar_color,
       fields[19] AS text, fields[22] AS tweet_count, fields[10] AS created, fields[23] AS tweet_created,
       fields[26] AS user_timezone, fields[11] AS description
FROM split
