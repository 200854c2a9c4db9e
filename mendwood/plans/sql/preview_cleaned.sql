SELECT * FROM {{clean_profiles}} ORDER BY row_id LIMIT 10
