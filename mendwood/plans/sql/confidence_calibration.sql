WITH bins AS (
    SELECT model_id, least(floor(confidence * 10), 9)::INT AS bin_no, count(*) AS n_rows,
           avg(confidence) AS mean_confidence, count(*) FILTER (WHERE is_right) AS n_right
    FROM {{evaluated_predictions}}
    WHERE split_name = 'test' AND confidence BETWEEN 0 AND 1 GROUP BY ALL
)
SELECT model_id, bin_no, n_rows, mean_confidence, n_right / n_rows AS accuracy,
       sum(n_right) OVER from_here / sum(n_rows) OVER from_here AS accuracy_from_here
FROM bins WINDOW from_here AS (PARTITION BY model_id ORDER BY bin_no DESC)
