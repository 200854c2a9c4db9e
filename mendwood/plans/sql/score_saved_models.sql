WITH walkers AS MATERIALIZED {{scorable_feed}}, counts AS {{feed_term_counts}}
SELECT model_id, row_id, predicted_index, predicted_gender, confidence FROM {{running_predictions}}
QUALIFY n_trees = max(n_trees) OVER (PARTITION BY model_id)
