WITH encoded AS MATERIALIZED {{clean_profiles}}, fitted_on AS (SELECT * FROM encoded),
     encoded_counts AS {{hashed_term_counts}}, weights AS {{idf_weights}}
SELECT row_id, slot, label_index, slot_value
FROM {{feature_slots}} JOIN encoded USING (row_id) JOIN {{index_labels}} USING (gender)
