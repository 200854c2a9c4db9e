-- Every line with the fragment as it stands after that line, built up one line at a time.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER in_file AS place,
           coalesce(lag(is_complete) OVER in_file, true) AS follows_record,
           lead(line_no) OVER in_file IS NULL AS is_last
    FROM export_lines JOIN {{count_fields}} USING (file_id, line_no)
    WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)
), grown AS (
    SELECT file_id, place, line_no, line, is_last, line_no AS start, 1::BIGINT AS n_lines, line AS fragment,
           n_fields::BIGINT AS width
    FROM numbered WHERE is_complete OR follows_record
    UNION ALL
    SELECT n.file_id, n.place, n.line_no, n.line, n.is_last,
           CASE WHEN g.width >= 26 THEN n.line_no ELSE g.start END,
           CASE WHEN g.width >= 26 THEN 1 ELSE g.n_lines + 1 END,
           CASE WHEN g.width >= 26 THEN n.line ELSE g.fragment || '<br>' || n.line END AS joined,
           len(string_split(regexp_replace(reverse(regexp_replace(joined, '[^",]', '', 'g')),
               '"[^"]*"?', '', 'g'), ','))
    FROM grown g JOIN numbered n ON n.file_id = g.file_id AND n.place = g.place + 1
    WHERE NOT n.is_complete AND NOT n.follows_record
)
SELECT * FROM grown
