SELECT row_id, text_column, any_value(len(tokens))::INT AS n_tokens, count(term)::INT AS n_terms,
       coalesce(string_agg(term, ' ' ORDER BY token_no), '') AS terms
FROM {{token_lists}} LEFT JOIN {{term_occurrences}} USING (row_id, text_column)
GROUP BY row_id, text_column
