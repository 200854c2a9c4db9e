WITH raw_profiles AS MATERIALIZED (SELECT DISTINCT * FROM profile_feed)
SELECT row_id, account_id, timezone('UTC', observed_at) AS observed_at, cleaned.* EXCLUDE (row_id)
FROM {{clean_profiles}} cleaned JOIN raw_profiles USING (row_id)
