-- Weights for all buckets, from `counts` and the rows `fitted_on`, which the caller defines.
WITH buckets AS (
    SELECT unnest(['text', 'description']) AS text_column, range::INT AS bucket_no FROM range(1000)
), used AS (
    SELECT * FROM counts WHERE row_id IN (SELECT row_id FROM fitted_on)
)
SELECT *, ln((n_docs + 1) / (doc_freq + 1)) AS idf
FROM (
    SELECT text_column, bucket_no, (SELECT count(*) FROM fitted_on) AS n_docs, count(row_id) AS doc_freq
    FROM buckets LEFT JOIN used USING (text_column, bucket_no)
    GROUP BY text_column, bucket_no
)
