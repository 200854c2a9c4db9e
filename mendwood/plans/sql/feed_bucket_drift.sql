WITH feed AS (
    WITH counts AS {{feed_term_counts}}, fitted_on AS MATERIALIZED {{scorable_feed}} SELECT * FROM {{fitted_idf}}
)
SELECT text_column, bucket_no, base.doc_freq AS base_docs, feed.doc_freq AS feed_docs,
       ((feed.doc_freq + 1) / (feed.n_docs + 1)) / ((base.doc_freq + 1) / (base.n_docs + 1)) AS drift_ratio
FROM {{idf_weights}} base JOIN feed USING (text_column, bucket_no)
