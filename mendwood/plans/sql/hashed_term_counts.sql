SELECT row_id, text_column, bucket_no, count(*)::INT AS term_count FROM {{hashed_terms}} GROUP BY ALL
