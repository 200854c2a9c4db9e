WITH tallies AS (
    SELECT model_id, account_id, predicted_index, predicted_gender, count(DISTINCT row_id) AS n
    FROM prediction_log JOIN {{decode_predictions}} USING (model_id, row_id) JOIN raw_profiles USING (row_id)
    WHERE predicted_index IS NOT NULL GROUP BY ALL
)
SELECT model_id, account_id, predicted_index, predicted_gender,
       (sum(n) OVER (PARTITION BY model_id, account_id))::BIGINT AS n_votes, n / n_votes AS vote_share
FROM tallies
QUALIFY row_number() OVER (PARTITION BY model_id, account_id ORDER BY n DESC, predicted_index) = 1
