-- DuckDB lowers letter by letter, so Unicode's two rules that do not, dotted I and final sigma, come first.
WITH texts AS (
    SELECT row_id, unnest(['text', 'description']) AS text_column, unnest([text, description]) AS value
    FROM raw_profiles
), lowered AS (
    SELECT *, lower(regexp_replace(replace(value, 'İ', 'i' || chr(775)),
           '([\p{Lu}\p{Ll}])Σ([^\p{Lu}\p{Ll}]|$)', '\1ς\2', 'g')) AS small
    FROM texts WHERE value IS NOT NULL
)
SELECT row_id, text_column,
       CASE WHEN regexp_full_match(value, '[[:space:]]+') THEN []
            ELSE string_split(rtrim(regexp_replace(small, '[[:space:]]', ' ', 'g'), ' '), ' ') END AS tokens
FROM lowered
