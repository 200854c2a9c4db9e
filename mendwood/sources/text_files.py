"""Read and write folders of text files as whole files, numbered lines or repaired records."""

import re
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from mendwood.functions.quoting import identifier, literal
from mendwood.local import create_local_dataframe
from mendwood.operators.carry import add_row_numbers
from mendwood.sources import filesystem
from mendwood.sources.arrow_files import resolve_uri
from mendwood.workspace import checkpoint, ship_package

BYTE_ORDER_MARK = "\ufeff"


def write_whole_files(files: DataFrame, folder: str) -> None:
    """Write each row's `body` byte for byte to the file named by `file`. A null body produces an empty file.

    Tasks write directly because Spark's writers would generate the file names and add line endings.
    Each file is renamed into place only once complete, and task retries are idempotent.
    """
    spark = files.sparkSession
    ship_package(spark)
    filesystem.make_folder(spark, folder)
    target_uri = filesystem.uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_uri(target_uri)
        for batch in batches:
            for name, body in zip(batch["file"].to_pylist(), batch["body"]):
                if "/" in name:
                    raise ValueError(f"Not a plain file name: {name}")
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(body.as_py() or b"")
                fs.move(temp_path, f"{root}/{name}")
            yield batch.select(["file"])

    written_df = files.selectExpr("file", "CAST(body AS BINARY) AS body").mapInArrow(
        write_partition, "file string"
    )
    written_df.write.format("noop").mode("append").save()


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per non-empty file, with its relative path as `file` and its UTF-8 text as `body`."""
    files = spark.read.format("binaryFile").load(folder)
    return files.selectExpr(
        f"{relative_path_sql(spark, folder)} AS file", "CAST(content AS STRING) AS body"
    )


def relative_path_sql(spark: SparkSession, folder: str) -> str:
    """Return a SQL expression for the path of a row's source file, relative to `folder`."""
    prefix = urlsplit(filesystem.uri(spark, folder)).path.rstrip("/") + "/"
    start = f"nullif(instr(_metadata.file_path, {literal(prefix)}), 0) + {len(prefix)}"
    encoded_path = (
        f"coalesce(substr(_metadata.file_path, {start}), _metadata.file_name)"
    )
    return f"url_decode(replace({encoded_path}, '+', '%2B'))"


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def scan_lines(
    spark: SparkSession, folder: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Read the files in `folder`, or the paths in `only`, as `file`, `line_no` (consecutive from 1) and `line`.

    Lines end at LF, CRLF or CR. A leading byte order mark is treated as an encoding marker and stripped.
    Files of any size are read in splits, whose line counts determine each split's starting line number.
    """
    lines = spark.read.text(
        folder if only is None else list(map(_escape_glob, only))
    ).selectExpr(
        f"{relative_path_sql(spark, folder)} AS file",
        "_metadata.file_block_start AS _chunk",
        "monotonically_increasing_id() AS _serial",
        "value AS line",
    )
    return add_row_numbers(checkpoint(lines), ["file"], "line_no", first=1).select(
        "file", "line_no", "line"
    )


def write_records(
    records: DataFrame, folder: str, file_col: str = "file_id", numbered: bool = False
) -> None:
    """Write each file's records in input order, one per line, overwriting `folder`.

    Output is partitioned by input file as `<file_col>=<value>`. Large files are written by multiple
    tasks as part files numbered in order. If `numbered` is set, `line_no` is prepended as an extra
    field so that `read_numbered_records` can trace each record back to the input. Range partitioning
    reads `records` a second time to find partition boundaries, so materialize them first.
    """
    quoted_col = identifier(file_col)
    line_expr = "concat(line_no, ',', record)" if numbered else "record"
    sorted_df = records.repartitionByRange(quoted_col, "line_no").sortWithinPartitions(
        quoted_col, "line_no"
    )
    writer = sorted_df.selectExpr(
        quoted_col, f"{line_expr} AS value"
    ).write.partitionBy(file_col)
    writer.mode("overwrite").option("partitionOverwriteMode", "static").text(folder)


def read_numbered_records(
    spark: SparkSession, folder: str, file_field: StructField
) -> DataFrame:
    """Read the numbered output of `write_records` as the `file_field` column, `line_no` and `record`."""
    quoted_col = identifier(file_field.name)
    lines = spark.read.schema(f"value string, {quoted_col} string").text(
        folder, lineSep="\n"
    )
    if lines.select("value").isEmpty():
        # Without partition folders, Spark would treat the partition column as a data column.
        lines = create_local_dataframe(spark, [], lines.schema)
    return lines.selectExpr(
        f"CAST({quoted_col} AS {file_field.dataType.simpleString()}) AS {quoted_col}",
        "CAST(substring_index(value, ',', 1) AS BIGINT) AS line_no",
        "substr(value, instr(value, ',') + 1) AS record",
    )
