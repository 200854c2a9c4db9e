SELECT DISTINCT model_id, row_id, split_name,
       CASE WHEN label_index >= 0 THEN class_names[label_index + 1] END AS gender,
       CASE WHEN predicted_index >= 0 THEN class_names[predicted_index + 1] END AS predicted_gender
FROM prediction_log LEFT JOIN model_catalog USING (model_id)
