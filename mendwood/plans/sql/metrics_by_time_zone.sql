WITH sliced AS (
    SELECT *, coalesce(nullif(user_timezone, ''), 'Empty') AS slice
    FROM {{evaluated_predictions}} JOIN raw_profiles USING (row_id)
    WHERE split_name = 'test'
)
SELECT model_id, slice AS user_timezone, n_rows, accuracy, weighted_f1 FROM {{slice_metrics}}
