SELECT model_id, split_name, label_index, predicted_index, count(*) AS n_rows,
       max(timezone('UTC', scored_at)) AS last_scored_at
FROM {{evaluated_predictions}}
GROUP BY ALL
