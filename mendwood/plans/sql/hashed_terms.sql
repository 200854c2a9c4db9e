-- Every term occurrence with its bucket: 32-bit MurmurHash3 with seed 42, signed, modulo 1000.
WITH occurrences AS MATERIALIZED {{term_occurrences}}, padded AS (
    SELECT term, strlen(term) AS n, hex(encode(term)) || '00000000' AS digits
    FROM (SELECT DISTINCT term FROM occurrences)
), words AS (
    SELECT term, n, list_transform(range(0, n // 4 * 8 + 1, 8), lambda i:
        ('0x' || digits[i + 7:i + 8] || digits[i + 5:i + 6] || digits[i + 3:i + 4]
            || digits[i + 1:i + 2])::UBIGINT::HUGEINT
        * 3432918353 % 4294967296) AS scaled
    FROM padded
), mixed AS MATERIALIZED (
    SELECT term, n,
           list_transform(scaled, lambda k: (k * 32768 % 4294967296 + k // 131072) * 461845907 % 4294967296) AS keys
    FROM words
), folded AS MATERIALIZED (
    SELECT term, xor(xor(list_reduce(list_prepend(42::HUGEINT, keys[1:n // 4]), lambda h, k:
        ((xor(h, k) * 8192 % 4294967296 + xor(h, k) // 524288) * 5 + 3864292196) % 4294967296),
               keys[-1]), n::HUGEINT) AS h0
    FROM mixed
), finished AS (
    SELECT term, xor(h0, h0 // 65536) * 2246822507 % 4294967296 AS h1,
           xor(h1, h1 // 8192) * 3266489909 % 4294967296 AS h2,
           xor(h2, h2 // 65536) AS h3, h3 - h3 // 2147483648 * 4294967296 AS signed
    FROM folded
)
SELECT row_id, text_column, term, ((signed % 1000 + 1000) % 1000)::INT AS bucket_no
FROM occurrences JOIN finished USING (term)
