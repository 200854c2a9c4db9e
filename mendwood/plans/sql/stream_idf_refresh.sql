WITH feed AS (
    WITH raw_profiles AS MATERIALIZED (SELECT DISTINCT * FROM profile_feed) SELECT * FROM {{idf_weights}}
)
SELECT text_column, bucket_no, base.n_docs + feed.n_docs AS n_docs, base.doc_freq + feed.doc_freq AS doc_freq,
       ln((base.n_docs + feed.n_docs + 1) / (base.doc_freq + feed.doc_freq + 1)) AS idf
FROM {{idf_weights}} base JOIN feed USING (text_column, bucket_no)
