"""Incremental Parquet tables with idempotent batch writes.

Each batch has its own subfolder, which is read only after Spark writes its `_SUCCESS` marker. Rewriting a
batch overwrites only that subfolder, so replayed or interrupted batches are safe across restarts.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mendwood.functions.quoting import identifier
from mendwood.local import create_local_dataframe
from mendwood.sources import filesystem

SNAPSHOT_INTERVAL = 16


class AppendTable:
    """A table containing the rows of all committed batches."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._made: dict[int, str] = {}

    def write(self, df: DataFrame, batch_no: int) -> None:
        path = self._path(batch_no)
        if not filesystem.exists(self.spark, path):
            self._made[batch_no] = path
        df.write.mode("overwrite").parquet(path)

    def remove_own_batches(self, before: int) -> None:
        """Delete batches older than `before` that this instance created. Pre-existing batches are retained."""
        for batch_no in [n for n in self._made if n < before]:
            filesystem.remove_folder(self.spark, self._made.pop(batch_no))

    def batches(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        markers = filesystem.glob_paths(self.spark, f"{self._path('*')}/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].removeprefix("batch-")) for marker in markers
        )

    def read(self, batches: Iterable[int] | None = None) -> DataFrame:
        paths = [
            self._path(batch_no)
            for batch_no in (self.batches() if batches is None else batches)
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _path(self, batch_no: int | str) -> str:
        return f"{self.folder}/batch-{batch_no}"


class KeyedTable:
    """A merge-on-read table with the latest row per key, ranked by `newest_by` (nulls lowest), then batch number.

    A merge writes only the incoming rows, so its cost scales with batch size rather than table size.
    Every `snapshot_interval`-th merge writes a full snapshot instead, which bounds the number of batches a
    reader must combine. Subfolders older than the last two snapshots are never read again. Each run deletes
    the ones it created to limit storage growth in long-running streams; those from previous runs are retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        snapshot_interval: int = SNAPSHOT_INTERVAL,
    ) -> None:
        self.keys = keys
        self.newest_by = newest_by
        self.snapshot_interval = snapshot_interval
        self._stored = AppendTable(
            spark, folder, StructType([*schema, StructField("_batch_no", LongType())])
        )

    def merge(self, df: DataFrame, batch_no: int) -> None:
        """Upsert a batch by key. Batches must arrive in ascending order and may be replayed."""
        versions = df.withColumn("_batch_no", F.expr(f"{batch_no}L"))
        is_snapshot = batch_no % self.snapshot_interval == 0
        if is_snapshot:
            versions = versions.unionByName(
                self._versions([n for n in self._stored.batches() if n < batch_no])
            )
        self._stored.write(self._newest(versions), batch_no)
        if is_snapshot:
            self._stored.remove_own_batches(before=batch_no - self.snapshot_interval)

    def read(self) -> DataFrame:
        return self._newest(self._versions(self._stored.batches())).drop("_batch_no")

    def _versions(self, batches: Sequence[int]) -> DataFrame:
        latest_snapshot = max(
            (n for n in batches if n % self.snapshot_interval == 0), default=0
        )
        return self._stored.read(n for n in batches if n >= latest_snapshot)

    def _newest(self, versions: DataFrame) -> DataFrame:
        values = ", ".join(
            identifier(name) for name in versions.columns if name not in self.keys
        )
        sort_key = ", ".join(map(identifier, [*self.newest_by, "_batch_no"]))
        latest_df = versions.groupBy(*self.keys).agg(
            F.expr(f"max_by(struct({values}), struct({sort_key})) AS _newest")
        )
        return latest_df.select(*self.keys, "_newest.*").select(
            *self._stored.schema.names
        )
