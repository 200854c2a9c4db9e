WITH files AS (
    SELECT upload_id, string_split(replace(replace(body, E'\r\n', E'\n'), E'\r', E'\n'), E'\n') AS pieces
    FROM upload_files
), pieces AS (
    SELECT upload_id, generate_subscripts(pieces, 1) AS line_no, unnest(pieces) AS line, len(pieces) AS n FROM files
)
SELECT upload_id, line_no, line FROM pieces WHERE line_no < n OR line <> ''
