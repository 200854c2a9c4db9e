WITH training AS MATERIALIZED (
    SELECT row_id, gender FROM raw_profiles JOIN {{keyed_split}} USING (row_id) WHERE split_name = 'train'
), buckets AS (
    SELECT text_column, bucket_no, count(*) FILTER (WHERE gender = 'brand') AS b,
           count(*) FILTER (WHERE gender = 'female') AS f, count(*) FILTER (WHERE gender = 'male') AS m, count(*) AS n
    FROM training JOIN {{hashed_term_counts}} USING (row_id)
    GROUP BY ALL
), totals AS (
    SELECT *, (SELECT count(*) FROM training WHERE gender = 'brand') AS all_b,
           (SELECT count(*) FROM training WHERE gender = 'female') AS all_f,
           (SELECT count(*) FROM training WHERE gender = 'male') AS all_m, (SELECT count(*) FROM training) AS all_n
    FROM buckets
)
SELECT text_column, bucket_no, b AS n_brand, f AS n_female, m AS n_male,
       1 - (all_b ^ 2 + all_f ^ 2 + all_m ^ 2) / all_n ^ 2 AS impurity_before,
       n / all_n * (1 - (b ^ 2 + f ^ 2 + m ^ 2) / n ^ 2)
       + (all_n - n) / all_n * (1 - ((all_b - b) ^ 2 + (all_f - f) ^ 2 + (all_m - m) ^ 2) / greatest(all_n - n, 1) ^ 2)
       AS impurity_after
FROM totals
