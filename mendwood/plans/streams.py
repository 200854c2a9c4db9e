"""Streaming jobs that run on the historical data in a data directory.

Each job replays a table in micro-batches and returns the stored result. Rerunning with the same
`output_dir` resumes from the last checkpoint. Use `mendwood.streaming` to run the same jobs on live streams.
"""

from pyspark.sql import DataFrame, SparkSession

from mendwood.operators.classifiers import FOREST
from mendwood.operators.splitting import IS_TEST
from mendwood.plans.features import build_timezone_dictionary
from mendwood.plans.inputs import raw_profiles, load_saved_models, with_stop_words
from mendwood.plans.uploads import replace_file_with_upload_id, land_uploads
from mendwood.profiles import PROFILES
from mendwood.sources import filesystem
from mendwood.sources.tables import read_table, table_path
from mendwood.streaming import feed, monitoring
from mendwood.streaming.replay import Replay, compute_batch_bytes, replay_table
from mendwood.streaming.sinks import Destination
from mendwood.streaming.uploads import repair_arriving_files
from mendwood.workspace import new_scratch_path

__all__ = [
    "stream_repair_uploads",
    "stream_clean_feed",
    "stream_score_feed",
    "upsert_account_classes",
    "stream_idf_refresh",
    "stream_hourly_input_health",
    "stream_confusion_counts",
    "stream_rolling_metrics",
]

STREAM_SCHEMAS = {
    "profile_feed": """row_id bigint, account_id bigint, gender string, fav_number string, link_color string,
        sidebar_color string, text string, tweet_count string, created string, tweet_created string,
        user_timezone string, description string, observed_at timestamp, received_at timestamp""",
    "prediction_log": """row_id bigint, model_id bigint, split_name string, label_index int, predicted_index int,
        probability array<double>, scored_at timestamp, received_at timestamp""",
}


def _replay_source_table(
    spark: SparkSession, data_dir: str, table: str, output_dir: str | None
) -> Replay:
    replay_dir = output_dir or new_scratch_path(spark, "stream")
    return replay_table(
        spark,
        table_path(data_dir, table),
        STREAM_SCHEMAS[table],
        "received_at",
        replay_dir,
    )


def stream_repair_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair uploaded files as they arrive and append their records to the output table.

    Uses the same rules as `repair_export_files`.
    """
    output_dir = output_dir or new_scratch_path(spark, "stream")
    landing_path = land_uploads(
        read_table(spark, data_dir, "upload_files"), f"{output_dir}/uploads"
    )
    bytes_per_batch = compute_batch_bytes(
        spark, filesystem.total_bytes(spark, landing_path)
    )
    return replace_file_with_upload_id(
        repair_arriving_files(
            spark, landing_path, Destination(output_dir), bytes_per_batch
        ).finish()
    )


def stream_clean_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append deduplicated, labelled feed rows that pass the `clean_profiles` rules to the cleaned table."""
    stream_df, destination = _replay_source_table(
        spark, data_dir, "profile_feed", output_dir
    )
    return feed.clean_feed(
        stream_df, PROFILES, destination, keep=["account_id", "observed_at"]
    ).finish()


def stream_score_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the streaming feed with the saved forests.

    Each prediction is appended once to `predictions`. Returns the `daily` table, which counts predictions by
    the UTC day on which the profile was observed.
    """
    stream_df, destination = _replay_source_table(
        spark, data_dir, "profile_feed", output_dir
    )
    predictions_destination = destination.part("predictions")
    feed.score_feed(
        stream_df, load_saved_models(spark, data_dir, FOREST), predictions_destination
    ).finish()
    daily_counts_df = feed.count_daily_classes(
        spark, predictions_destination, destination.part("daily")
    ).finish()
    return daily_counts_df.withColumnRenamed("predicted_label", "predicted_gender")


def upsert_account_classes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each account's current class as predicted by the saved forests.

    Uses the account's latest scorable row by event time, regardless of arrival order.
    """
    stream_df, destination = _replay_source_table(
        spark, data_dir, "profile_feed", output_dir
    )
    upsert_job = feed.track_current_classes(
        stream_df, load_saved_models(spark, data_dir, FOREST), "account_id", destination
    )
    return (
        upsert_job.finish()
        .drop("predicted_index")
        .withColumnRenamed("predicted_label", "predicted_gender")
    )


def stream_idf_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update `idf_weights` with each micro-batch of labelled feed rows.

    The result matches a single batch fit on the cleaned profiles and the feed combined.
    """
    stream_df, destination = _replay_source_table(
        spark, data_dir, "profile_feed", output_dir
    )
    return feed.refresh_idf(
        stream_df,
        raw_profiles(spark, data_dir),
        with_stop_words(spark, data_dir),
        destination,
    ).finish()


def stream_hourly_input_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the feed's data quality per UTC hour of event time.

    Counts the rows that arrived over an hour late, are labelled, are scorable, or have a time zone unseen during
    training.
    """
    stream_df, destination = _replay_source_table(
        spark, data_dir, "profile_feed", output_dir
    )
    monitoring_job = feed.monitor_input_health(
        stream_df,
        PROFILES,
        "user_timezone",
        build_timezone_dictionary(spark, data_dir),
        destination,
    )
    return monitoring_job.finish().withColumnRenamed("n_unseen", "n_unseen_zone")


def stream_confusion_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the prediction log's row count and latest scoring time per model, split, label and prediction."""
    return monitoring.count_confusion(
        *_replay_source_table(spark, data_dir, "prediction_log", output_dir)
    ).finish()


def stream_rolling_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track test metrics over seven-day sliding windows to detect model degradation.

    A window starts at every UTC midnight. Late-arriving rows update the windows that they belong to.
    """
    stream_df, destination = _replay_source_table(
        spark, data_dir, "prediction_log", output_dir
    )
    return (
        monitoring.track_rolling_metrics(stream_df.filter(IS_TEST), destination)
        .finish()
        .drop("n_correct")
    )
