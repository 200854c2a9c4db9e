WITH sliced AS (
    SELECT *, date_trunc('day', timezone('UTC', scored_at))::TIMESTAMP - to_days(unnest(range(7))::INT) AS slice
    FROM {{evaluated_predictions}}
    WHERE split_name = 'test' AND scored_at IS NOT NULL
)
SELECT * RENAME (slice AS window_start) FROM {{slice_metrics}}
