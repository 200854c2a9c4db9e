SELECT model_id, account_id, row_id, observed_at, predicted_gender, confidence FROM {{forest_feed_scores}}
QUALIFY row_number() OVER (PARTITION BY model_id, account_id ORDER BY observed_at DESC NULLS LAST, row_id DESC) = 1
