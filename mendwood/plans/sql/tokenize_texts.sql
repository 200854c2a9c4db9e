SELECT row_id, text_column, (generate_subscripts(tokens, 1) - 1)::INT AS token_no, unnest(tokens) AS token
FROM {{token_lists}}
