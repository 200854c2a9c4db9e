WITH matched AS (
    SELECT row_id, unnest(['created', 'tweet_created']) AS date_column,
           regexp_extract(unnest([created, tweet_created]),
               '^[ \t]*(\d{1,4})/[ \t]*(\d{1,4})/[ \t]*(\d{1,4}) [ \t]*(\d{1,4}):[ \t]*(\d{1,4})(?:\D|$)',
               ['a', 'b', 'y', 'h', 'e']) AS run
    FROM raw_profiles
), numbers AS (
    SELECT row_id, date_column, TRY_CAST(run.a AS INT) AS a, TRY_CAST(run.b AS INT) AS b, TRY_CAST(run.y AS INT) AS y,
           TRY_CAST(run.h AS INT) AS h, TRY_CAST(run.e AS INT) AS e,
           CASE WHEN length(run.y) = 2 THEN y + CASE WHEN y < 40 THEN 2000 ELSE 1900 END
                WHEN y >= 1583 THEN y END AS full_year
    FROM matched
)
SELECT row_id, date_column,
       make_timestamp(full_year, 1, 1, 0, 0, 0) + to_months(e - 1) + to_days(b - 1)
           + to_hours(h) + to_minutes(a) AS swapped_at,
       CASE WHEN h < 24 AND e < 60 THEN try(make_timestamp(full_year, a, b, h, e, 0)) END AS calendar_at
FROM numbers
