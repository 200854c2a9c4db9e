WITH counts AS MATERIALIZED (
    SELECT split_name, gender, count(*) AS n_rows, count(DISTINCT account_id) AS n_accounts
    FROM raw_profiles JOIN {{keyed_split}} USING (row_id)
    GROUP BY ALL
)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY split_name) AS share,
       gender IN (SELECT gender
                  FROM counts WHERE split_name = 'train' ORDER BY n_rows DESC, gender LIMIT 1) AS is_majority
FROM counts
