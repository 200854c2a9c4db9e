WITH encoded AS MATERIALIZED {{scorable_feed}}, encoded_counts AS {{feed_term_counts}},
     fitted_on AS {{clean_profiles}}, weights AS {{idf_weights}}
SELECT * FROM {{feature_slots}}
