"""Shared storage for intermediate results, so that jobs tolerate executor loss."""

import atexit
import io
import shutil
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from mendwood.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
PACKAGE_ARCHIVE = "mendwood-package.zip"

_SHIP_PACKAGE_LOCK = threading.Lock()
_SCRATCH_TABLES: ContextVar[list[str]] = ContextVar("scratch_tables")


def shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names, which every executor can reach.

    A local session may leave the setting out and gets a temporary folder, which goes with the process.
    A cluster may not.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="mendwood-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, preserving its partitioning and ordering."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def _new_table_path(spark: SparkSession, prefix: str) -> str:
    path = new_scratch_path(spark, prefix)
    _SCRATCH_TABLES.get([]).append(path)
    return path


def _write_new_table(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a new Parquet table in the shared directory and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning in downstream reads.
    """
    return _write_new_table(df, _new_table_path(df.sparkSession, prefix))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that the current thread materialized inside the block."""
    table_paths: list[str] = []
    token = _SCRATCH_TABLES.set(table_paths)
    try:
        yield
    finally:
        _SCRATCH_TABLES.reset(token)
        for path in table_paths:
            filesystem.remove_folder(spark, path)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialize the result of `compute`, then delete the intermediate tables it materialized.

    Deleting them is safe because the result's lineage starts at its own files.
    """
    path = _new_table_path(spark, prefix)
    with scratch_tables(spark):
        return _write_new_table(compute(), path)


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within this block, make Spark delete each query's shuffle files as soon as the query finishes."""
    previous_value = spark.conf.get(CLEANUP_SETTING)
    spark.conf.set(CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(CLEANUP_SETTING, previous_value)


def _build_package_archive() -> bytes:
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers without installing it on the executors."""
    with _SHIP_PACKAGE_LOCK:
        if not any(
            path.endswith(PACKAGE_ARCHIVE) for path in spark.sparkContext.listFiles
        ):
            path = f"{new_scratch_path(spark, 'code')}/{PACKAGE_ARCHIVE}"
            filesystem.write_new_file(spark, path, _build_package_archive())
            spark.sparkContext.addPyFile(path)
