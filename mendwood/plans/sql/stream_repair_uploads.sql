WITH export_lines AS MATERIALIZED (SELECT upload_id AS file_id, line_no, line FROM {{scan_lines}})
SELECT * RENAME (file_id AS upload_id) FROM {{repair_export_files}}
