"""Streaming table sinks that neither lose nor duplicate rows across restarts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mendwood.sources.batch_tables import KeyedTable

# State that holds every row ID seen will outgrow the heap. RocksDB keeps it on disk and checkpoints only changes.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Destination:
    """Output location and trigger settings for a streaming query. Reuse the same folder to resume.

    Attributes:
        folder: base directory for the output table and the streaming checkpoint.
        interval: trigger interval, such as "1 minute". None processes the available data and stops.
        state_partitions: state store partition count, fixed at the first start. Defaults to the session's
            shuffle partitions.
    """

    folder: str
    interval: str | None = None
    state_partitions: int | None = None

    @property
    def table(self) -> str:
        return f"{self.folder}/table"

    def part(self, name: str) -> Destination:
        """Return a destination in the subdirectory `name`, for one query of a multi-query job."""
        return replace(self, folder=f"{self.folder}/{name}")


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and a function that reads the current snapshot of its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def start(
    spark: SparkSession, writer: DataStreamWriter, destination: Destination
) -> StreamingQuery:
    """Start the streaming query, applying any `STATE_DEFAULTS` that the session does not override."""
    settings = {
        key: spark.conf.get(key, None) or default
        for key, default in STATE_DEFAULTS.items()
    }
    if destination.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(destination.state_partitions)
    trigger = (
        {"processingTime": destination.interval}
        if destination.interval
        else {"availableNow": True}
    )
    with _override_session_conf(spark, settings):
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{destination.folder}/progress")
            .start()
        )


def append(stream_df: DataFrame, destination: Destination) -> RunningStream:
    """Append `stream_df` to a Parquet table with exactly-once semantics."""
    spark = stream_df.sparkSession
    query = start(
        spark,
        stream_df.writeStream.format("parquet").option("path", destination.table),
        destination,
    )
    return RunningStream(
        query, lambda: spark.read.schema(stream_df.schema).parquet(destination.table)
    )


def upsert(
    stream_df: DataFrame,
    destination: Destination,
    keys: Sequence[str],
    newest_by: Sequence[str] = (),
) -> RunningStream:
    """Upsert streaming rows, or the updated rows of a streaming aggregation, into a `KeyedTable`."""
    spark = stream_df.sparkSession
    table = KeyedTable(spark, destination.table, stream_df.schema, keys, newest_by)
    writer = stream_df.writeStream.outputMode("update").foreachBatch(table.merge)
    return RunningStream(start(spark, writer, destination), table.read)


@contextmanager
def _override_session_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session config. A query started inside the block keeps its own copy."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
