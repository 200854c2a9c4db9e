"""Repair CSV files as they arrive in a landing directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mendwood.operators.repair import RepairRules, repair_records
from mendwood.sources.batch_tables import AppendTable
from mendwood.sources.text_files import scan_lines
from mendwood.streaming.sinks import Destination, RunningStream, start

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
RECORD_SCHEMA = "file string, line_no bigint, n_lines bigint, record string"


def repair_arriving_files(
    spark: SparkSession,
    landing_dir: str,
    destination: Destination,
    batch_bytes: int,
    rules: RepairRules = RepairRules(),
) -> RunningStream:
    """Append the repaired records of each new file in `landing_dir`. Files must be complete when they appear.

    Record fragments are never merged across files, so micro-batches are independent and the query is stateless. The
    stream supplies only file paths, which Spark has already listed on the driver. The files are then read in chunks,
    so they can be of any size.
    """
    table = AppendTable(spark, destination.table, StructType.fromDDL(RECORD_SCHEMA))

    def repair_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Deduplicate paths: the source repeats a batch's files if any file name looks like a glob pattern.
        if paths := sorted({row.path for row in batch_df.collect()}):
            lines = scan_lines(batch_df.sparkSession, landing_dir, only=paths)
            table.write(
                repair_records(lines, replace(rules, file="file")).hint("rebalance"),
                batch_id,
            )

    reader = (
        _listing_session(spark)
        .readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
    )
    paths_df = (
        reader.option("maxBytesPerTrigger", batch_bytes)
        .load(landing_dir)
        .select("path")
    )
    return RunningStream(
        start(spark, paths_df.writeStream.foreachBatch(repair_batch), destination),
        table.read,
    )


def _listing_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session that lists a batch's files with one task per core instead of one per file."""
    session = spark.newSession()
    for key, value in (
        {LISTING_TASKS_SETTING: spark.sparkContext.defaultParallelism}
        | spark.conf.getAll
    ).items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session
