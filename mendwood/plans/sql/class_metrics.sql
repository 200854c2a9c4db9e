WITH sliced AS (SELECT *, split_name AS slice FROM {{evaluated_predictions}})
SELECT * RENAME (slice AS split_name) FROM {{slice_class_metrics}}
