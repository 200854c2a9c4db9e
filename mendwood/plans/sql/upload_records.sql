-- Every record of every upload as a list of unquoted fields. Record 1 is the header.
WITH files AS (
    SELECT upload_id,
           regexp_extract_all(replace(replace(body, E'\r\n', E'\n'), E'\r', E'\n'), '(?:"[^"]*"|[^"\n])+') AS records
    FROM upload_files
), records AS (
    SELECT upload_id, generate_subscripts(records, 1) AS record_no, unnest(records) AS record FROM files
), split AS (
    SELECT upload_id, record_no,
           list_transform(regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1),
                          lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM records
)
SELECT *, list_transform(first(fields) OVER (PARTITION BY upload_id ORDER BY record_no), lambda f: lower(f)) AS header
FROM split
