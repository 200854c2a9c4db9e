-- Cutting quoted stretches out of the reversed line leaves the commas with evenly many quotes to their right.
SELECT file_id, line_no,
       len(string_split(regexp_replace(reverse(regexp_replace(line, '[^",]', '', 'g')),
           '"[^"]*"?', '', 'g'), ','))::INT AS n_fields,
       n_fields >= 26 AS is_complete
FROM export_lines
