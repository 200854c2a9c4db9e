"""Read WARC files as byte ranges, one per record."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mendwood.sources.text_files import relative_path_sql
from mendwood.workspace import materialize

# Prefix of the first line of every record in WARC 1.0 and 1.1.
RECORD_MARKER = "WARC/1."
HEADER_BYTES = 8192


def record_metadata_columns(record: Column) -> list[Column]:
    """Return the `length`, SHA-256 `digest` and `target_uri` columns for a record's bytes. Null is treated as empty."""
    content = F.coalesce(record.cast("binary"), F.lit(b""))
    header = F.substring_index(
        F.make_valid_utf8(F.substring(content, 1, HEADER_BYTES).cast("string")),
        "\r\n\r\n",
        1,
    )
    uri = F.regexp_extract(header, r"(?im)^WARC-Target-URI:[ \t]*<?([^>\s]+)", 1)
    return [
        F.octet_length(content).cast("long").alias("length"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
        F.nullif(uri, F.lit("")).alias("target_uri"),
    ]


def hash_records(records: DataFrame) -> DataFrame:
    """Return `replica`, `file` and `offset`, plus the `record_metadata_columns` of the bytes in `record`."""
    return records.select(
        "replica",
        "file",
        F.col("offset").cast("long"),
        *record_metadata_columns(F.col("record"))
    )


def _pieces(spark: SparkSession, replica: str, folder: str) -> DataFrame:
    """Split a folder's files on the record marker and compute each segment's metadata with and without that prefix."""
    segments = spark.read.text(folder, lineSep=RECORD_MARKER, recursiveFileLookup=True)
    return segments.select(
        F.lit(replica).alias("replica"),
        F.expr(relative_path_sql(spark, folder)).alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.struct(
            *record_metadata_columns(F.concat(F.lit(RECORD_MARKER), "value"))
        ).alias("marked"),
        F.struct(*record_metadata_columns(F.col("value"))).alias("bare"),
    )


def hash_warc_files(
    spark: SparkSession, replica_folders: Mapping[str, str]
) -> DataFrame:
    """Hash all records in the replica folders, returning the `hash_records` schema with `file` relative to its folder.

    Files are split on the record marker; header lengths are ignored because they may be corrupt. Large files can
    therefore be read in parallel, but a payload containing the marker counts as two records. Bytes before the first
    marker also count as a record. For compressed files, offsets refer to the decompressed bytes.
    """
    segments = materialize(
        reduce(
            DataFrame.union, (_pieces(spark, *item) for item in replica_folders.items())
        ),
        "warc-pieces",
    )
    splits = segments.groupBy("replica", "file", "split").agg(
        F.sum("marked.length").alias("length")
    )
    file_window = Window.partitionBy("replica", "file").orderBy("split")
    # The first segment of a file has no leading marker.
    split_start = (
        F.sum("length").over(file_window) - F.col("length") - len(RECORD_MARKER)
    )
    split_window = Window.partitionBy("replica", "file", "split").orderBy("position")
    offset = (
        F.col("start")
        + F.sum("marked.length").over(split_window)
        - F.col("marked.length")
    )
    return (
        segments.join(
            splits.select("replica", "file", "split", split_start.alias("start")),
            ["replica", "file", "split"],
        )
        .withColumn("offset", offset)
        .withColumn(
            "record",
            F.when(F.col("offset") < 0, F.col("bare")).otherwise(F.col("marked")),
        )
        .select(
            "replica",
            "file",
            F.greatest("offset", F.lit(0)).alias("offset"),
            "record.*",
        )
        .filter(F.col("length") > 0)
    )
