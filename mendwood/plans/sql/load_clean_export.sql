WITH raw_profiles AS MATERIALIZED (SELECT [file_id, line_no] AS row_id, * FROM {{parse_export_records}})
SELECT row_id[1] AS file_id, row_id[2] AS line_no, * EXCLUDE (row_id) FROM {{clean_profiles}}
