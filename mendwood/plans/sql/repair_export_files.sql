SELECT file_id, start AS line_no, n_lines, fragment AS record FROM {{line_fragments}} WHERE width >= 26
