SELECT model_id, observed_at::DATE AS observed_day, predicted_gender, count(*) AS n_rows,
       avg(confidence) AS mean_confidence
FROM {{forest_feed_scores}}
WHERE observed_at IS NOT NULL GROUP BY ALL
