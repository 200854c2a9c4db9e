"""Read CSV files with Spark's built-in reader."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from mendwood.functions import csv_text
from mendwood.functions.quoting import identifier, literal
from mendwood.local import broadcast_if_small
from mendwood.operators.csv_files import column_positions
from mendwood.operators.records import DOUBLED_QUOTE
from mendwood.sources.text_files import (
    BYTE_ORDER_MARK,
    read_whole_files,
    relative_path_sql,
)
from mendwood.workspace import checkpoint


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    text_columns: Sequence[str] = (),
    escape: str = DOUBLED_QUOTE,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files that share the same header.

    If `schema` is omitted, an extra pass infers it, keeping `text_columns` as strings. Allowing
    multiline quoted fields forces each file to be read by a single task, so repair large files
    first and disable `multi_line`.
    """
    options = {"header": True, "escape": escape, "multiLine": multi_line}
    if schema is None:
        inferred = spark.read.csv(path, inferSchema=True, **options).schema
        schema = StructType(
            [
                StructField(f.name, StringType()) if f.name in text_columns else f
                for f in inferred
            ]
        )
    return spark.read.csv(path, schema=schema, **options)


def scan_csv_by_header(
    spark: SparkSession, folder: str, columns: Sequence[str], escape: str
) -> DataFrame:
    """Read small CSV files with differing headers exactly as Spark would read each file individually.

    Returns `file` and the requested `columns` as strings. Headers are read in a separate first pass, then used
    to map each record's fields to columns by position.
    """
    header_expr = csv_text.parse_header(
        csv_text.first_record(f"trim(LEADING {literal(BYTE_ORDER_MARK)} FROM body)")
    )
    headers = checkpoint(
        read_whole_files(spark, folder)
        .selectExpr(
            "file",
            f"{header_expr} AS header",
            "length(body) - length(replace(body, ',', '')) AS n_commas",
        )
        .selectExpr(
            "file", f"{column_positions('header', columns)} AS positions", "n_commas"
        )
    )
    max_position, max_commas = headers.selectExpr(
        "greatest(max(array_max(positions)), 0)", "max(n_commas)"
    ).first()
    positional_cols = [f"_c{i}" for i in range(max_position + 1)]
    schema = StructType([StructField(name, StringType()) for name in positional_cols])
    options = {
        "header": True,
        "multiLine": True,
        "escape": escape,
        "maxColumns": (max_commas or 0) + 2,
    }
    records = spark.read.csv(folder, schema=schema, **options).selectExpr(
        f"{relative_path_sql(spark, folder)} AS file",
        f"array({', '.join(positional_cols)}) AS fields",
    )
    value_exprs = [
        f"get(fields, positions[{i}]) AS {identifier(name)}"
        for i, name in enumerate(columns)
    ]
    return records.join(broadcast_if_small(headers), "file").selectExpr(
        "file", *value_exprs
    )
