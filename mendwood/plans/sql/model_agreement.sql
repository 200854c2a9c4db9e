WITH tested AS (
    SELECT * FROM {{evaluated_predictions}} JOIN {{decode_predictions}} USING (model_id, row_id, split_name)
    WHERE split_name = 'test'
)
SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS n_rows,
       count(*) FILTER (WHERE a.predicted_gender = b.predicted_gender) AS n_agree,
       count(*) FILTER (WHERE a.is_right AND b.is_right) AS n_both_right,
       count(*) FILTER (WHERE a.is_right AND NOT b.is_right) AS n_only_a,
       count(*) FILTER (WHERE NOT a.is_right AND b.is_right) AS n_only_b,
       count(*) FILTER (WHERE NOT a.is_right AND NOT b.is_right) AS n_both_wrong
FROM tested a JOIN tested b ON a.row_id = b.row_id AND a.model_id < b.model_id
GROUP BY ALL
