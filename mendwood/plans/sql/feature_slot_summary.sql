WITH classes AS MATERIALIZED {{index_labels}}, nonzero AS (
    SELECT label_index, slot, count(*) AS n, min(slot_value) AS low, max(slot_value) AS high, sum(slot_value) AS total
    FROM {{featurize_profiles}}
    WHERE slot_value <> 0 GROUP BY ALL
)
SELECT gender, slot, n_rows, coalesce(n, 0) AS n_nonzero,
       CASE WHEN n = n_rows THEN low ELSE least(low, 0) END AS min_value,
       CASE WHEN n = n_rows THEN high ELSE greatest(high, 0) END AS max_value,
       coalesce(total, 0) / n_rows AS mean_value
FROM (SELECT *, unnest(range(2014))::INT AS slot FROM classes) LEFT JOIN nonzero USING (label_index, slot)
