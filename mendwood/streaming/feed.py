"""Clean, score and monitor a streaming feed of raw rows.

In addition to its `TableSpec` columns, a feed has `observed_at` (nullable) and `received_at`.
Rows can be late or duplicated. Results do not depend on arrival order or micro-batch size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwood.functions.dates import to_utc_date
from mendwood.operators import cleaning, terms
from mendwood.operators.dictionary import CategoryDictionary
from mendwood.operators.saved_trees import SavedTrees
from mendwood.sources.batch_tables import AppendTable
from mendwood.spec import Kind, TableSpec
from mendwood.streaming.deliveries import deduplicate_stream
from mendwood.streaming.sinks import Destination, RunningStream, append, start, upsert

LATENESS_THRESHOLD = "INTERVAL 1 HOUR"


def clean_feed(
    feed: DataFrame, spec: TableSpec, destination: Destination, keep: Sequence[str] = ()
) -> RunningStream:
    """Clean and deduplicate the labelled rows and append them to `destination`."""
    return append(
        deduplicate_stream(cleaning.clean_table(feed, spec, keep), spec.key),
        destination,
    )


def score_feed(
    feed: DataFrame, models: SavedTrees, destination: Destination
) -> RunningStream:
    """Append one deduplicated prediction per model and scorable row."""
    spec = models.spec
    scored = models.score(
        cleaning.clean_inputs(feed, spec, ["observed_at"]), [*spec.key, "observed_at"]
    )
    return append(deduplicate_stream(scored, ["model_id", *spec.key]), destination)


def count_daily_classes(
    spark: SparkSession, scores: Destination, destination: Destination
) -> RunningStream:
    """Stream the output of `score_feed` and upsert row counts and mean confidence per model, UTC day and class."""
    schema = "model_id bigint, observed_at timestamp, predicted_label string, confidence double"
    keys = ["model_id", "observed_day", "predicted_label"]
    daily_stats = (
        spark.readStream.schema(schema)
        .parquet(scores.table)
        .filter("observed_at IS NOT NULL")
        .withColumn("observed_day", F.expr(to_utc_date("observed_at")))
        .groupBy(*keys)
        .agg(F.expr("count(*) AS n_rows"), F.expr("avg(confidence) AS mean_confidence"))
    )
    return upsert(daily_stats, destination, keys)


def track_current_classes(
    feed: DataFrame, models: SavedTrees, id_col: str, destination: Destination
) -> RunningStream:
    """Upsert each model's prediction for the latest scorable row of each entity, identified by `id_col`.

    Rows are ranked by `observed_at`, with nulls oldest and ties going to the highest key. Duplicates and
    late-arriving older rows cannot change the result, so no state is needed beyond the table itself.
    """
    spec = models.spec
    scored = models.score(
        cleaning.clean_inputs(feed, spec, [id_col, "observed_at"]),
        [id_col, *spec.key, "observed_at"],
    )
    return upsert(
        scored,
        destination,
        keys=["model_id", id_col],
        newest_by=["observed_at", *spec.key],
    )


def refresh_idf(
    feed: DataFrame, base_df: DataFrame, spec: TableSpec, destination: Destination
) -> RunningStream:
    """Maintain `idf_weights` over the union of the raw rows in `base_df` and the feed.

    Base counts are computed only on the first start, and feed counts are held in streaming state, so no row is
    read twice. Every new row changes all weights, so each micro-batch writes a full, fixed-size snapshot.
    """
    spark = feed.sparkSession

    def count_doc_freqs(cleaned_df: DataFrame) -> DataFrame:
        doc_buckets = terms.explode_document_buckets(
            terms.count_terms(cleaned_df, spec), spec
        )
        return doc_buckets.groupBy("text_column", "bucket_no").agg(
            F.expr("sum(doc_freq) AS doc_freq")
        )

    initial_counts = count_doc_freqs(base_df.filter(cleaning.passes_cleaning(spec)))
    base_table = AppendTable(spark, f"{destination.folder}/base", initial_counts.schema)
    if not base_table.batches():
        base_table.write(initial_counts, batch_no=0)
    base_counts = base_table.read()
    base_weights = terms.idf_weights(base_counts, spec)
    weights_table = AppendTable(spark, destination.table, base_weights.schema)

    def write_batch(feed_counts: DataFrame, batch_no: int) -> None:
        weights_table.write(
            terms.idf_weights(feed_counts.unionByName(base_counts), spec), batch_no
        )

    def read_latest_weights() -> DataFrame:
        batches = weights_table.batches()
        return weights_table.read(batches[-1:]) if batches else base_weights

    texts = feed.filter(cleaning.passes_cleaning(spec)).select(
        *spec.key, *spec.of_kind(Kind.TEXT)
    )
    writer = (
        count_doc_freqs(deduplicate_stream(texts, spec.key))
        .writeStream.outputMode("complete")
        .foreachBatch(write_batch)
    )
    return RunningStream(start(spark, writer, destination), read_latest_weights)


def monitor_input_health(
    feed: DataFrame,
    spec: TableSpec,
    category_col: str,
    encoder: CategoryDictionary,
    destination: Destination,
) -> RunningStream:
    """Upsert counts of late, labelled, scorable and unseen-category rows per UTC hour of `observed_at`."""
    df = cleaning.fill_category(
        feed.filter("observed_at IS NOT NULL"), [category_col]
    ).selectExpr(
        *spec.key,
        category_col,
        "observed_at",
        f"received_at > observed_at + {LATENESS_THRESHOLD} AS is_late",
        f"{cleaning.has_label(spec.label, spec.classes)} AS is_labelled",
        f"{cleaning.is_scorable(spec)} AS is_scorable",
    )
    flagged_df = encoder.encode(df, category_col, "_index").withColumn(
        "is_unseen", F.expr(f"_index = {encoder.size}")
    )
    hourly_counts = (
        deduplicate_stream(flagged_df.drop(category_col, "_index"), spec.key)
        .groupBy(F.window("observed_at", "1 hour").start.alias("hour_start"))
        .agg(
            F.expr("count(*) AS n_rows"),
            *(
                F.expr(f"count_if(is_{flag}) AS n_{flag}")
                for flag in ("late", "labelled", "scorable", "unseen")
            ),
        )
    )
    return upsert(hourly_counts, destination, ["hour_start"])
