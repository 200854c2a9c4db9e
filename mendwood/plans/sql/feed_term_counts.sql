WITH raw_profiles AS (SELECT DISTINCT * FROM profile_feed) SELECT * FROM {{hashed_term_counts}}
