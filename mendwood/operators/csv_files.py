"""Operators for whole CSV files, stored one per row in `body`, each with its own header.

Spark's CSV reader assumes the same column order and line ending for all input files. Uploaded
files vary in both, so these operators parse each body with SQL expressions, without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendwood.functions import csv_text, scalars
from mendwood.functions.quoting import identifier, literal
from mendwood.functions.text import lower_case


def split_header_and_records(
    files_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per file with `keys`, the lowercase column names in `header`, and the data `records`."""
    key_cols = [identifier(key) for key in keys]
    header_expr = csv_text.parse_header("get(parts, 0)")
    return files_df.selectExpr(
        *key_cols, f"coalesce({csv_text.split_records('body')}, array()) AS parts"
    ).selectExpr(
        *key_cols,
        f"coalesce({header_expr}, array()) AS header",
        "slice(parts, 2, size(parts)) AS records",
    )


def column_positions(header: str, columns: Sequence[str]) -> str:
    """Return SQL for an array with the first index of each of `columns` in a lowercase header, or -1 if absent."""
    positions = (
        f"CAST(array_position({header}, {literal(name.lower())}) AS INT) - 1"
        for name in columns
    )
    return f"array({', '.join(positions)})"


def read_by_header(
    files_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per record with `keys` plus `columns` as strings, matched case-insensitively by header name.

    A value is null if its column is missing from the header, the record is too short, or the field is empty.
    """
    key_cols = [identifier(key) for key in keys]
    positions_df = split_header_and_records(files_df, keys).withColumn(
        "positions", F.expr(column_positions("header", columns))
    )
    records_df = positions_df.selectExpr(
        *key_cols, "positions", "explode_outer(records) AS record"
    ).filter("record IS NOT NULL")
    value_exprs = [
        f"nullif({csv_text.unquote_field(f'get(fields, positions[{i}])')}, '') AS {identifier(name)}"
        for i, name in enumerate(columns)
    ]
    return records_df.withColumn(
        "fields", F.expr(csv_text.split_raw_fields("record"))
    ).selectExpr(*key_cols, *value_exprs)


def check_headers(
    files_df: DataFrame, keys: Sequence[str], required_cols: Sequence[str]
) -> DataFrame:
    """Report each file's missing `required_cols` and how many records have fewer or more fields than the header."""
    required_literals = ", ".join(map(literal, required_cols))
    file_stats = split_header_and_records(files_df, keys).selectExpr(
        *map(identifier, keys),
        "size(header) AS n_header_fields",
        f"transform(records, record -> size({csv_text.split_raw_fields('record')})) AS widths",
        f"filter(array({required_literals}), name -> NOT array_contains(header, {lower_case('name')})) AS missing",
    )
    return file_stats.selectExpr(
        *map(identifier, keys),
        "n_header_fields",
        "CAST(size(widths) AS BIGINT) AS n_records",
        "CAST(size(filter(widths, width -> width < n_header_fields)) AS BIGINT) AS n_short",
        "CAST(size(filter(widths, width -> width > n_header_fields)) AS BIGINT) AS n_wide",
        "array_join(missing, ',') AS missing_columns",
        "size(missing) = 0 AS is_accepted",
    )


def infer_types(files_df: DataFrame) -> DataFrame:
    """Return the file count, non-null value count and narrowest compatible type for each lowercase column name."""
    # Prepend a null record as a header placeholder, so that header-only files are still counted.
    records_df = split_header_and_records(files_df).selectExpr(
        "transform(header, (name, i) -> IF(array_position(header, name) = i + 1, name, NULL)) AS names",
        "array_prepend(records, NULL) AS records",
    )
    fields_df = records_df.selectExpr(
        "names", "explode_outer(records) AS record"
    ).selectExpr(
        "record IS NULL AS is_header",
        f"inline(arrays_zip(names, coalesce({csv_text.split_raw_fields('record')}, array()))) AS (column_name, field)",
    )
    values_df = (
        fields_df.filter("column_name IS NOT NULL")
        .withColumn("value", F.expr(f"nullif({csv_text.unquote_field('field')}, '')"))
        .withColumn("whole", F.expr(scalars.parse_integer("value")))
    )
    type_checks = {
        "int": f"whole {scalars.INT_RANGE}",
        "bigint": f"whole {scalars.BIGINT_RANGE}",
        "double": f"whole IS NOT NULL OR value RLIKE {literal(scalars.NUMBER_PATTERN)}",
        "boolean": r"value RLIKE r'(?i)\A(?:true|false)\z'",
    }
    when_clauses = " ".join(
        f"WHEN bool_and(coalesce({predicate}, false)) FILTER (WHERE value IS NOT NULL) THEN '{type_name}'"
        for type_name, predicate in type_checks.items()
    )
    return values_df.groupBy("column_name").agg(
        F.expr("count_if(is_header) AS n_files"),
        F.expr("count(value) AS n_values"),
        F.expr(f"CASE {when_clauses} ELSE 'string' END AS inferred_type"),
    )
