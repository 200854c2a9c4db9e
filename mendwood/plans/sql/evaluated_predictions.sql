SELECT DISTINCT *, label_index = predicted_index AS is_right,
       CASE WHEN predicted_index >= 0 THEN probability[predicted_index + 1] END AS confidence
FROM prediction_log WHERE label_index IS NOT NULL AND predicted_index IS NOT NULL
