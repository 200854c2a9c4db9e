"""Readers for the job input tables in a data directory."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwood.operators.cleaning import clean_table, select_columns
from mendwood.operators.saved_trees import SavedTrees
from mendwood.profiles import PROFILES
from mendwood.sources import filesystem
from mendwood.sources.tables import read_table, table_path
from mendwood.spec import TableSpec

MAX_INLINE_STOP_WORDS = 50_000


def with_stop_words(
    spark: SparkSession, data_dir: str, spec: TableSpec = PROFILES
) -> TableSpec:
    """Return `spec` configured with the `stop_words` table, keeping Spark's English defaults if it is absent.

    A list too large to inline in query plans is referenced as a table instead, with identical results.
    """
    path = table_path(data_dir, "stop_words")
    if not filesystem.glob_paths(spark, path):
        return spec
    word_rows = spark.read.parquet(path).select("word").take(MAX_INLINE_STOP_WORDS + 1)
    if len(word_rows) > MAX_INLINE_STOP_WORDS:
        return replace(spec, stop_table=path)
    return replace(spec, stop_words=tuple(sorted(row.word for row in word_rows)))


def raw_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw labelled profiles."""
    return read_table(spark, data_dir, "raw_profiles")


def read_cleaned_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the labelled profiles."""
    return clean_table(raw_profiles(spark, data_dir), PROFILES)


def profile_feed(
    spark: SparkSession, data_dir: str, columns: Iterable[str] = PROFILES.inputs
) -> DataFrame:
    """Read `row_id` and `columns` from the feed of newer, mostly unlabelled profiles, deduplicated.

    Rows with the same ID are duplicates. Each task deduplicates locally before the shuffle, regardless of the
    number of duplicates.
    """
    return select_columns(
        read_table(spark, data_dir, "profile_feed"), ["row_id", *columns]
    ).distinct()


def load_saved_models(
    spark: SparkSession, data_dir: str, model_kind: str | None = None
) -> SavedTrees:
    """Load the models that have saved nodes, optionally filtered by `model_kind`."""
    nodes_df, catalog_df = (
        read_table(spark, data_dir, name) for name in ("model_nodes", "model_catalog")
    )
    if model_kind is not None:
        nodes_df = nodes_df.join(
            catalog_df.filter(F.col("model_kind") == model_kind),
            "model_id",
            "left_semi",
        )
    return SavedTrees.load(nodes_df, catalog_df, with_stop_words(spark, data_dir))
