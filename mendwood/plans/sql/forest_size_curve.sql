WITH walkers AS MATERIALIZED {{clean_profiles}}, counts AS {{hashed_term_counts}}, steps AS (
    SELECT *, lag(predicted_index) OVER (PARTITION BY model_id, row_id ORDER BY n_trees) AS previous_index
    FROM {{running_predictions}}
    WHERE model_kind = 'forest'
)
SELECT model_id, n_trees, count(*) AS n_rows, count(*) FILTER (WHERE predicted_gender = gender) AS n_correct,
       n_correct / n_rows AS accuracy, count(*) FILTER (WHERE predicted_index <> previous_index) AS n_changed
FROM steps JOIN walkers USING (row_id)
GROUP BY model_id, n_trees
