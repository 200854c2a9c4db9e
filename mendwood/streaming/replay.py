"""Replay a stored table as a stream to backfill a streaming job's tables and state."""

import math
import time
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from mendwood.local import broadcast_if_small
from mendwood.sources import filesystem
from mendwood.streaming.sinks import Destination
from mendwood.workspace import checkpoint

BATCH_SETTING = "spark.mendwood.maxBatchBytes"
MAX_BATCH_BYTES = 16 << 30
MIN_BATCHES = 3
MAX_FILE_BYTES = 128 << 20

# A file version is identified by its path, size and modification time.
_FILE_VERSION_SQL = "struct(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS _version"


class Replay(NamedTuple):
    """The streaming DataFrame of a replayed table and the destination of the job that consumes it."""

    rows: DataFrame
    destination: Destination


def compute_batch_bytes(spark: SparkSession, total_bytes: int) -> int:
    """Return the micro-batch size that splits `total_bytes` into several batches, capped at the configured maximum."""
    return min(
        int(spark.conf.get(BATCH_SETTING, str(MAX_BATCH_BYTES))),
        total_bytes // MIN_BATCHES + 1,
    )


def replay_table(
    spark: SparkSession, path: str, schema: str, arrival_col: str, job_dir: str
) -> Replay:
    """Stream the Parquet file or directory at `path` in `arrival_col` order for the job stored in `job_dir`.

    A manifest tracks the files already ingested. On each start, files that are new or whose size or modification time
    has changed are replayed in full. Delivery is therefore at-least-once, as the streaming jobs assume of any source.
    """
    source_df = spark.read.schema(schema).parquet(path)
    versions_df = source_df.selectExpr(_FILE_VERSION_SQL)
    manifest_dir = f"{job_dir}/ledger"
    staging_dir = f"{job_dir}/arrivals"
    for directory in (manifest_dir, staging_dir):
        filesystem.make_folder(spark, directory)
    new_versions_df = checkpoint(
        versions_df.distinct().subtract(
            spark.read.schema(versions_df.schema).parquet(manifest_dir)
        )
    )
    new_bytes, min_mtime_micros = new_versions_df.selectExpr(
        "sum(_version.file_size)", "unix_micros(min(_version.file_modification_time))"
    ).first()

    batch_bytes = compute_batch_bytes(
        spark, new_bytes or filesystem.total_bytes(spark, path)
    )
    files_per_batch = math.ceil(batch_bytes / MAX_FILE_BYTES)
    if new_bytes:
        is_recent = (
            f"_metadata.file_modification_time >= timestamp_micros({min_mtime_micros})"
        )
        recent_df = source_df.filter(is_recent).selectExpr("*", _FILE_VERSION_SQL)
        incremental_df = recent_df.join(
            broadcast_if_small(new_versions_df), "_version", "left_semi"
        ).drop("_version")
        _write_in_arrival_order(
            incremental_df,
            arrival_col,
            math.ceil(new_bytes / batch_bytes) * files_per_batch,
            f"{staging_dir}/{uuid.uuid4().hex}",
        )
        new_versions_df.write.mode("append").parquet(manifest_dir)

    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return Replay(reader.parquet(staging_dir), Destination(job_dir))


def _write_in_arrival_order(
    df: DataFrame, arrival_col: str, n_files: int, output_dir: str
) -> None:
    """Write `df` to Parquet and set modification times so that a stream reads the files in `arrival_col` order."""
    spark = df.sparkSession
    df.repartitionByRange(n_files, arrival_col).write.parquet(output_dir)
    paths = sorted(filesystem.glob_paths(spark, f"{output_dir}/part-*"))
    now_ms = time.time_ns() // 1_000_000
    for age_ms, path in enumerate(reversed(paths)):
        filesystem.set_modification_time(spark, path, now_ms - age_ms)
