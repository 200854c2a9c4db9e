-- Per-class metrics of the rows `sliced`, by model and by their column `slice`.
WITH labelled AS (
    SELECT model_id, slice, label_index AS class_index, count(*) AS n_labelled,
           count(*) FILTER (WHERE is_right) AS n_right
    FROM sliced GROUP BY ALL
), predicted AS (
    SELECT model_id, slice, predicted_index AS class_index, count(*) AS n_named FROM sliced GROUP BY ALL
)
SELECT model_id, slice, class_index, coalesce(n_labelled, 0) AS support, coalesce(n_named, 0) AS n_predicted,
       coalesce(n_right, 0) AS n_correct,
       coalesce(n_right / n_named, 0) AS class_precision, coalesce(n_right / n_labelled, 0) AS class_recall,
       coalesce(2 * class_precision * class_recall / nullif(class_precision + class_recall, 0), 0) AS class_f1
FROM labelled FULL JOIN predicted USING (model_id, slice, class_index)
