SELECT file_id, line_no, line, start AS fragment_line_no,
       CASE WHEN bool_or(is_last) OVER in_fragment THEN 'end_of_file' ELSE 'displaced' END AS reason
FROM {{line_fragments}}
WINDOW in_fragment AS (PARTITION BY file_id, start)
QUALIFY max(width) OVER in_fragment < 26
