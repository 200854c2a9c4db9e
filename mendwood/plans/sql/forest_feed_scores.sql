SELECT * FROM {{score_saved_models}}
JOIN (SELECT DISTINCT row_id, account_id, timezone('UTC', observed_at) AS observed_at FROM profile_feed) USING (row_id)
WHERE model_id IN (SELECT model_id FROM model_catalog WHERE model_kind = 'forest')
