WITH judged AS (
    SELECT row_id, account_id, gender, list_filter([
               CASE WHEN gender IS NULL OR gender NOT IN ('male', 'female', 'brand') THEN 'gender' END,
               CASE WHEN n.fav_number IS NULL OR isnan(n.fav_number) THEN 'fav_number' END,
               CASE WHEN text IS NULL THEN 'text' END,
               CASE WHEN n.tweet_count IS NULL OR isnan(n.tweet_count) THEN 'tweet_count' END,
               CASE WHEN created IS NULL THEN 'created' END,
               CASE WHEN tweet_created IS NULL THEN 'tweet_created' END,
               CASE WHEN description IS NULL THEN 'description' END], lambda name: name IS NOT NULL) AS failed
    FROM raw_profiles JOIN {{cast_counts}} n USING (row_id)
)
SELECT row_id, account_id, gender, array_to_string(failed, ',') AS failed_columns, len(failed)::INT AS n_failed
FROM judged WHERE len(failed) > 0
