"""Cleaning operators for parsed rows. Every step is a projection or a filter, so all of them support streaming."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendwood.functions import dates, scalars
from mendwood.functions.dates import CALENDAR_FIELDS, DEFAULT_PIVOT_YEAR, DateReading
from mendwood.functions.quoting import identifier, is_one_of
from mendwood.spec import Kind, TableSpec

REQUIRED_KINDS = (Kind.TEXT, Kind.NUMBER, Kind.DATE)


def as_text(column: str) -> str:
    """Return SQL that casts a column to string, so that cleaning rules also accept already typed columns."""
    return f"CAST({identifier(column)} AS STRING)"


def select_columns(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select `columns`, ignoring duplicate names. Raise a `ValueError` listing any that are missing."""
    required = list(dict.fromkeys(columns))
    available = {name.lower() for name in rows.columns}
    missing = [name for name in required if name.lower() not in available]
    if missing:
        raise ValueError(
            f"The input lacks required columns: {', '.join(missing)}. It has: {', '.join(rows.columns)}."
        )
    return rows.selectExpr(*map(identifier, required))


def cast_numeric(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast `columns` to double. Non-numeric values become null."""
    return rows.withColumns(
        {name: F.expr(scalars.parse_double(as_text(name))) for name in columns}
    )


def decode_hex(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse hexadecimal codes as integers. Missing and invalid values become 0."""
    return rows.withColumns(
        {name: F.expr(scalars.parse_hex_or_zero(as_text(name))) for name in columns}
    )


def fill_category(
    rows: DataFrame, columns: Iterable[str], fill: str = scalars.MISSING_CATEGORY
) -> DataFrame:
    """Replace nulls and empty strings in `columns` with `fill`."""
    return rows.withColumns(
        {
            name: F.expr(scalars.fill_missing_category(as_text(name), fill))
            for name in columns
        }
    )


def parse_timestamps(
    rows: DataFrame,
    output_cols: Mapping[str, str],
    date_reading: DateReading = DateReading.CALENDAR,
    pivot_year: int = DEFAULT_PIVOT_YEAR,
) -> DataFrame:
    """Parse slash-separated dates as timestamps, or null if invalid. `output_cols` maps input to output names."""
    parts_df = rows.withColumns(
        {
            dst: F.expr(dates.extract_date_parts(as_text(src)))
            for src, dst in output_cols.items()
        }
    )
    timestamps = {
        dst: F.expr(
            dates.timestamp_from_parts(identifier(dst), date_reading, pivot_year)
        )
        for dst in output_cols.values()
    }
    return parts_df.withColumns(timestamps)


def calendar_features(
    rows: DataFrame,
    prefixes: Mapping[str, str],
    date_reading: DateReading = DateReading.CALENDAR,
    fields: Sequence[str] = CALENDAR_FIELDS,
) -> DataFrame:
    """Add `<prefix>_<field>` columns for each date column in `prefixes`. Unparseable dates produce zeros."""
    timestamp_cols = {name: f"_instant_{i}" for i, name in enumerate(prefixes)}
    field_exprs = [
        f"{dates.extract_calendar_field(timestamp_cols[name], field)} AS {identifier(f'{prefix}_{field}')}"
        for name, prefix in prefixes.items()
        for field in fields
    ]
    return parse_timestamps(rows, timestamp_cols, date_reading).selectExpr(
        *map(identifier, rows.columns), *field_exprs
    )


def has_label(column: str, classes: Iterable[str] | None) -> str:
    """Return a SQL predicate matching labels in `classes`, or any non-null label if `classes` is None."""
    not_null = f"{identifier(column)} IS NOT NULL"
    return (
        f"({not_null})"
        if classes is None
        else f"({not_null} AND {is_one_of(as_text(column), classes)})"
    )


def filter_labels(
    rows: DataFrame, column: str, classes: Iterable[str] | None
) -> DataFrame:
    """Keep rows whose label is in `classes`. Matching is case-sensitive and does not trim whitespace."""
    return rows.filter(has_label(column, classes))


def drop_incomplete(rows: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with null or NaN in any of `columns` (all columns by default).

    Unlike the predicate used by `DataFrame.dropna`, these predicates are pushed down to the file scan.
    """
    dtypes = dict(rows.dtypes)
    conditions = [
        identifier(name)
        + (
            " <> double('NaN')"
            if dtypes[name] in ("float", "double")
            else " IS NOT NULL"
        )
        for name in (dtypes if columns is None else columns)
    ]
    return rows.filter(" AND ".join(conditions) or "true")


def build_input_checks(spec: TableSpec) -> dict[str, str]:
    """Map each required input column to a SQL predicate that is true for valid raw values and never null."""
    not_null_checks = {
        name: f"{identifier(name)} IS NOT NULL"
        for name in spec.of_kind(*REQUIRED_KINDS)
    }
    return not_null_checks | {
        name: scalars.is_number(as_text(name)) for name in spec.of_kind(Kind.NUMBER)
    }


def is_scorable(spec: TableSpec) -> str:
    """Return a SQL predicate matching raw rows that pass all input checks, regardless of label."""
    return "(" + (" AND ".join(build_input_checks(spec).values()) or "true") + ")"


def passes_cleaning(spec: TableSpec) -> str:
    """Return a SQL predicate matching raw rows that have a valid label and pass all input checks."""
    return f"({has_label(spec.label, spec.classes)} AND {is_scorable(spec)})"


def clean_inputs(
    raw_df: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Clean rows for scoring. No label is required.

    The result contains the key, the unchanged `keep` columns, the inputs, and the calendar fields of
    each date column. See `Kind` for how each input is cleaned and which invalid values drop a row.
    """
    rows = select_columns(raw_df, [*spec.key, *keep, *spec.inputs])
    rows = drop_incomplete(
        cast_numeric(rows, spec.of_kind(Kind.NUMBER)), spec.of_kind(*REQUIRED_KINDS)
    )
    rows = fill_category(
        decode_hex(rows, spec.of_kind(Kind.HEX)), spec.of_kind(Kind.CATEGORY)
    )
    prefixes = {name: spec.date_prefix(name) for name in spec.of_kind(Kind.DATE)}
    return calendar_features(rows, prefixes, spec.date_reading)


def clean_table(
    raw_df: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Clean rows for training: apply `clean_inputs` and keep only rows with a valid label."""
    return filter_labels(
        clean_inputs(raw_df, spec, [*keep, spec.label]), spec.label, spec.classes
    )


def preview(
    rows: DataFrame, n_rows: int = 10, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `n_rows` rows by `order_by`. If unordered, the rows are arbitrary and the scan stops early."""
    return (rows.orderBy(*order_by) if order_by else rows).limit(n_rows)
