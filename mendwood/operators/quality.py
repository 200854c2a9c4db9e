"""Data quality reports on the rows that cleaning rejects and the values it replaces with defaults."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendwood.functions import dates, scalars
from mendwood.functions.dates import CALENDAR_FIELDS, DateReading
from mendwood.functions.quoting import identifier, is_one_of, literal
from mendwood.local import create_local_dataframe
from mendwood.operators.cleaning import (
    as_text,
    has_label,
    build_input_checks,
    passes_cleaning,
)
from mendwood.spec import Kind, TableSpec

DEFAULTED_KINDS = (Kind.HEX, Kind.DATE, Kind.CATEGORY)


def find_rejected_rows(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the raw rows that cleaning drops, with all their `failed_columns` and `n_failed`."""
    checks = {
        spec.label: has_label(spec.label, spec.classes),
        **build_input_checks(spec),
    }
    failures_sql = ", ".join(
        f"IF({condition}, NULL, {literal(name)})" for name, condition in checks.items()
    )
    return (
        raw_df.filter(f"NOT {passes_cleaning(spec)}")
        .withColumn("_failed", F.expr(f"array_compact(array({failures_sql}))"))
        .selectExpr(
            "* EXCEPT (_failed)",
            "array_join(_failed, ',') AS failed_columns",
            "size(_failed) AS n_failed",
        )
    )


def count_column_defects(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count each column's null, empty, distinct and malformed values, and the retained rows filled with a default.

    Rows are grouped by value first, so each validation rule runs once per distinct value.
    """
    value_counts_df = (
        raw_df.withColumn("_is_kept", F.expr(passes_cleaning(spec)))
        .selectExpr(
            _unpivot_sql(spec.columns, "column_name"),
            "1L AS n_rows",
            "IF(_is_kept, 1L, 0L) AS n_kept",
        )
        .unionByName(_zero_counts(raw_df, spec))
        .groupBy("column_name", "value")
        .agg(F.expr("sum(n_rows) AS n_rows"), F.expr("sum(n_kept) AS n_kept"))
    )
    rules_by_kind = {
        Kind.NUMBER: scalars.is_number("value"),
        Kind.HEX: f"{scalars.parse_hex('value')} IS NOT NULL",
        Kind.DATE: f"{dates.timestamp_from_parts('numbers', spec.date_reading)} IS NOT NULL",
    }
    rules_by_column = {
        name: rules_by_kind[kind]
        for name, kind in spec.inputs.items()
        if kind in rules_by_kind
    }
    rules_by_column[spec.label] = has_label("value", spec.classes)
    when_clauses = " ".join(
        f"WHEN {literal(name)} THEN {rule}" for name, rule in rules_by_column.items()
    )
    date_parts_sql = f"IF({is_one_of('column_name', spec.of_kind(Kind.DATE))}, {dates.extract_date_parts('value')}, NULL)"
    validated_df = value_counts_df.withColumn(
        "numbers", F.expr(date_parts_sql)
    ).withColumns(
        {
            "is_sound": F.expr(
                f"coalesce(value <> '', false) AND CASE column_name {when_clauses} ELSE true END"
            ),
            "has_default": F.col("column_name").isin(*spec.of_kind(*DEFAULTED_KINDS)),
        }
    )
    return validated_df.groupBy("column_name").agg(
        F.expr("sum(IF(value IS NULL, n_rows, 0)) AS n_null"),
        F.expr("sum(IF(value = '', n_rows, 0)) AS n_empty"),
        F.expr("count(value) AS n_distinct"),
        F.expr("sum(IF(value <> '' AND NOT is_sound, n_rows, 0)) AS n_malformed"),
        F.expr("sum(IF(has_default AND NOT is_sound, n_kept, 0)) AS n_defaulted"),
    )


def parse_dates_both_ways(
    raw_df: DataFrame, date_columns: Sequence[str], keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per input row and `date_column`, with `keep_columns`, `swapped_at` and `calendar_at`."""
    quoted_columns = [identifier(name) for name in keep_columns]
    unpivoted_df = raw_df.selectExpr(
        *quoted_columns, _unpivot_sql(date_columns, "date_column")
    )
    return unpivoted_df.withColumn(
        "numbers", F.expr(dates.extract_date_parts("value"))
    ).selectExpr(
        *quoted_columns,
        "date_column",
        f"{dates.timestamp_from_parts('numbers', DateReading.SWAPPED)} AS swapped_at",
        f"{dates.timestamp_from_parts('numbers', DateReading.CALENDAR)} AS calendar_at",
    )


def count_date_parsing_differences(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the retained rows that differ between the two parsing modes, per date column and calendar `feature`."""
    timestamps_df = parse_dates_both_ways(
        raw_df.filter(passes_cleaning(spec)), spec.of_kind(Kind.DATE)
    )
    diff_count_exprs = [
        f"count_if({dates.extract_calendar_field('swapped_at', field)} <> {dates.extract_calendar_field('calendar_at', field)})"
        for field in CALENDAR_FIELDS
    ]
    totals_df = timestamps_df.groupBy("date_column").agg(
        F.expr("count(*) AS n_rows"),
        F.expr(
            "count_if(swapped_at IS NOT NULL AND calendar_at IS NULL) AS n_only_swapped"
        ),
        *(
            F.expr(count_sql).alias(field)
            for count_sql, field in zip(diff_count_exprs, CALENDAR_FIELDS)
        ),
    )
    per_feature_df = totals_df.unpivot(
        ["date_column", "n_rows", "n_only_swapped"],
        CALENDAR_FIELDS,
        "feature",
        "n_changed",
    )
    return per_feature_df.selectExpr(
        "date_column",
        "feature",
        "n_rows",
        "n_changed",
        "n_changed / n_rows AS changed_share",
        "n_only_swapped",
    )


def _unpivot_sql(columns: Iterable[str], name_column: str) -> str:
    """Build a SQL generator that unpivots `columns` into rows of column name and string `value`."""
    pairs = [f"{literal(name)}, {as_text(name)}" for name in columns]
    return f"stack({len(pairs)}, {', '.join(pairs)}) AS ({name_column}, value)"


def _zero_counts(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return a zero-count row per column, so that the report lists every column even for an empty table."""
    rows = [(name, None, 0, 0) for name in spec.columns]
    schema = "column_name string, value string, n_rows bigint, n_kept bigint"
    return create_local_dataframe(raw_df.sparkSession, rows, schema).coalesce(1)
