WITH terms AS (
    SELECT text_column, bucket_no, term, count(*) AS n
    FROM {{hashed_terms}} JOIN {{clean_profiles}} USING (row_id) GROUP BY ALL
)
SELECT text_column, bucket_no, count(*) AS n_distinct_terms, sum(n)::BIGINT AS n_occurrences,
       first(term ORDER BY n DESC, term) AS top_term, max(n) AS top_occurrences
FROM terms GROUP BY ALL
