SELECT row_id, text_column, bucket_no, term_count * idf AS weight
FROM {{hashed_term_counts}} JOIN {{idf_weights}} USING (text_column, bucket_no)
WHERE idf <> 0 AND row_id IN (SELECT row_id FROM {{clean_profiles}})
