"""DuckDB reference queries for the corpus jobs, covering the output that does not depend on a model or on sampling."""

_DOCUMENT_WORDS_SQL = r"""
    SELECT row_number() OVER () AS row_no, doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
"""

BASE_SCORES_SQL = f"""
WITH docs AS MATERIALIZED ({_DOCUMENT_WORDS_SQL}),
checksums AS (
    SELECT row_no, xor(4294967295, list_reduce(
        flatten([[ascii(digit)::BIGINT, 0, 0, 0, 0, 0, 0, 0] FOR digit IN string_split(doc_id::VARCHAR, '')]),
        lambda crc, byte: xor(xor(crc, byte) >> 1, 3988292384 * (xor(crc, byte) & 1)), 4294967295)) AS crc
    FROM docs),
tokens AS MATERIALIZED (
    SELECT row_no, doc_id, coalesce(crc % 5 = 1, false) AS held_out,
           translate(unnest(list_append(words, '')),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS token
    FROM docs JOIN checksums USING (row_no)),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5::DOUBLE) / (n + 0.5::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row_no, doc_id, held_out, n
"""

TEXT_STATISTICS_SQL = rf"""
WITH docs AS MATERIALIZED ({_DOCUMENT_WORDS_SQL}),
tokens AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS spelled
    FROM tokens WINDOW onward AS (PARTITION BY row_no ORDER BY place)),
repeated AS (
    SELECT row_no, place FROM windows WHERE spelled IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, spelled) > 1),
covered AS (SELECT row_no, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY row_no),
lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM docs)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (row_no)
"""

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT queries.vec_id AS query_id, vectors.vec_id,
           list_inner_product(queries.vector, vectors.vector)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 50 = 0) AS queries
    JOIN vectors ON queries.vec_id <> vectors.vec_id)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""
