WITH cells AS (
    SELECT upload_id, column_name,
           CASE WHEN record_no > 1 THEN nullif(fields[list_position(header, column_name)], '') END AS value
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM {{upload_records}})
), counted AS (
    SELECT column_name, count(DISTINCT upload_id) AS n_files, count(value) AS n_values,
           count(TRY_CAST(value AS INT)) FILTER (WHERE regexp_full_match(value, '[+-]?[0-9]+')) AS n_int,
           count(TRY_CAST(value AS BIGINT)) FILTER (WHERE regexp_full_match(value, '[+-]?[0-9]+')) AS n_bigint,
           count(*) FILTER (WHERE regexp_full_match(
               value, '[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)[[:space:]]*')) AS n_double,
           count(*) FILTER (WHERE lower(value) IN ('true', 'false')) AS n_boolean
    FROM cells GROUP BY column_name
)
SELECT column_name, n_files, n_values,
       CASE n_values WHEN 0 THEN 'string' WHEN n_int THEN 'int' WHEN n_bigint THEN 'bigint'
                     WHEN n_double THEN 'double' WHEN n_boolean THEN 'boolean' ELSE 'string' END AS inferred_type
FROM counted
