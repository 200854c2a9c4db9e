SELECT model_id, slice, sum(support)::BIGINT AS n_rows, sum(support * class_f1) / n_rows AS weighted_f1,
       sum(support * class_precision) / n_rows AS weighted_precision,
       sum(support * class_recall) / n_rows AS weighted_recall, sum(n_correct) / n_rows AS accuracy
FROM {{slice_class_metrics}}
GROUP BY model_id, slice
