SELECT model_id, label_index, predicted_index, predicted_gender, count(*) AS n_rows
FROM {{evaluated_predictions}} JOIN {{decode_predictions}} USING (model_id, row_id, split_name)
WHERE split_name = 'test' GROUP BY ALL
