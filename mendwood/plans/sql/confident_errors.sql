SELECT model_id, label_index,
       (row_number() OVER (PARTITION BY model_id, label_index ORDER BY confidence DESC, row_id))::INT AS error_rank,
       row_id, predicted_index, confidence, text, description
FROM {{evaluated_predictions}} LEFT JOIN raw_profiles USING (row_id)
WHERE split_name = 'test' AND NOT is_right AND confidence BETWEEN 0 AND 1
QUALIFY error_rank <= 20
