WITH counts AS {{hashed_term_counts}}, fitted_on AS MATERIALIZED {{clean_profiles}}
SELECT * FROM {{fitted_idf}}
