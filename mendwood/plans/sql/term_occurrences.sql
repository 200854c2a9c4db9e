SELECT row_id, text_column, token_no, token AS term FROM {{tokenize_texts}}
WHERE token NOT IN (SELECT lower(word) FROM stop_words)
