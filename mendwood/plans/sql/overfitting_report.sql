WITH scores AS MATERIALIZED (
    SELECT model_id, max(weighted_f1) FILTER (WHERE split_name = 'train') AS train_f1,
           max(weighted_f1) FILTER (WHERE split_name = 'test') AS test_f1
    FROM {{model_report}}
    GROUP BY model_id HAVING test_f1 IS NOT NULL
), majorities AS (
    SELECT model_id, first(class_index ORDER BY support DESC, class_index) AS majority
    FROM {{class_metrics}}
    WHERE split_name = 'train' GROUP BY model_id
), baselines AS (
    SELECT model_id, avg((label_index = majority)::INT) AS baseline_accuracy
    FROM {{evaluated_predictions}} JOIN majorities USING (model_id)
    WHERE split_name = 'test' GROUP BY model_id
)
SELECT model_id, model_name, train_f1, test_f1, test_f1 / nullif(train_f1, 0) AS f1_retained, baseline_accuracy,
       (SELECT 1 + count(*) FROM scores other WHERE other.test_f1 - scores.test_f1 > 1e-9)::INT AS test_rank
FROM scores LEFT JOIN model_catalog USING (model_id) LEFT JOIN baselines USING (model_id)
