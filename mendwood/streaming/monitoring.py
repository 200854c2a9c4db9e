"""Running confusion counts over a stream of logged predictions."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendwood.operators.metrics import confusion_counts, weighted_metrics
from mendwood.streaming.deliveries import deduplicate_stream
from mendwood.streaming.sinks import Destination, RunningStream, upsert

_PREDICTION_KEY = ["model_id", "row_id"]
_CONFUSION_COLUMNS = ["label_index", "predicted_index"]


def _distinct_evaluated_predictions(
    prediction_log: DataFrame, *extra_cols: str
) -> DataFrame:
    evaluated_df = prediction_log.filter(
        "label_index IS NOT NULL AND predicted_index IS NOT NULL"
    )
    return deduplicate_stream(
        evaluated_df.select(*_PREDICTION_KEY, *_CONFUSION_COLUMNS, *extra_cols),
        _PREDICTION_KEY,
    )


def count_confusion(
    prediction_log: DataFrame, destination: Destination
) -> RunningStream:
    """Upsert `n_rows` and `last_scored_at` per model, split, label and prediction."""
    keys = ["model_id", "split_name", *_CONFUSION_COLUMNS]
    confusion_df = (
        _distinct_evaluated_predictions(prediction_log, "split_name", "scored_at")
        .groupBy(*keys)
        .agg(F.expr("count(*) AS n_rows"), F.expr("max(scored_at) AS last_scored_at"))
    )
    return upsert(confusion_df, destination, keys)


def track_rolling_metrics(
    prediction_log: DataFrame, destination: Destination, n_days: int = 7
) -> RunningStream:
    """Track each model's metrics over sliding windows of `n_days` on `scored_at`, starting at each UTC midnight.

    The table stores confusion counts per window, which late rows can update. Metrics are computed on read.
    """
    keys = ["model_id", "window_start"]
    predictions = _distinct_evaluated_predictions(
        prediction_log.filter("scored_at IS NOT NULL"), "scored_at"
    )
    windowed_df = predictions.withColumn(
        "window_start", F.window("scored_at", f"{n_days} days", "1 day").start
    )
    stream = upsert(
        confusion_counts(windowed_df, *_CONFUSION_COLUMNS, keys),
        destination,
        [*keys, "label", "prediction"],
    )
    return replace(stream, read=lambda: weighted_metrics(stream.read(), keys))
