"""Parsing of single-line CSV records with a fixed schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendwood.functions.csv_text import (
    field_count,
    is_well_quoted,
    extract_leading_fields,
)
from mendwood.functions.quoting import identifier, literal

# Escape characters for a quote inside a quoted field.
DOUBLED_QUOTE = '"'
BACKSLASH = "\\"

# Record parse statuses.
OK = "ok"
WIDE = "wide"
BAD_QUOTES = "bad_quotes"


def skip_headers(records_df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Drop header records anywhere in the input, identified by a first field equal to `field_names[0]`."""
    return records_df.filter(
        f"substring_index(record, ',', 1) <> {literal(field_names[0])}"
    )


def parse_records(
    records_df: DataFrame,
    field_names: Sequence[str],
    columns: Sequence[str],
    escape: str = DOUBLED_QUOTE,
) -> DataFrame:
    """Parse `record` as CSV with the given `field_names`, adding `status` and the requested `columns`.

    Headers are skipped. Values remain strings, since type inference would read hex colours like `123E45`
    as numbers. Empty fields become null, and extra trailing fields are ignored.

    With doubled-quote escaping, a record with invalid quoting gets the status `bad_quotes` and null
    values. With backslash escaping, which is Spark's default, every record is parsed on a best-effort
    basis, so a doubled quote can shift its fields.
    """
    if escape == DOUBLED_QUOTE:
        leading_fields_sql = extract_leading_fields("record", len(field_names))
        status_sql = f"""CASE WHEN _head = record THEN '{OK}' WHEN {is_well_quoted("record")} THEN '{WIDE}'
                          ELSE '{BAD_QUOTES}' END"""
    else:
        leading_fields_sql = "record"
        status_sql = (
            f"IF({field_count('record')} > {len(field_names)}, '{WIDE}', '{OK}')"
        )

    # Reference fields by position, since a header can contain duplicate names.
    schema = ", ".join(f"_{position} STRING" for position in range(len(field_names)))
    projection_sql = ", ".join(
        f"fields._{field_names.index(name)} AS {identifier(name)}" for name in columns
    )
    options_sql = f"map('escape', {literal(escape)}, 'charToEscapeQuoteEscaping', {literal(escape)})"
    from_csv_sql = f"from_csv(nullif(_head, ''), {literal(schema)}, {options_sql})"
    # The generator blocks predicate pushdown, which would make each downstream filter parse the record again.
    values_sql = (
        f"inline(transform(array({from_csv_sql}), fields -> struct({projection_sql})))"
    )
    leading_fields_df = skip_headers(records_df, field_names).withColumn(
        "_head", F.expr(leading_fields_sql)
    )
    return leading_fields_df.selectExpr(
        "*", f"{status_sql} AS status", values_sql
    ).drop("_head")


def find_badly_quoted_records(
    records_df: DataFrame, field_names: Sequence[str]
) -> DataFrame:
    """Return the records that `parse_records` would mark as `bad_quotes`, without parsing them."""
    return skip_headers(records_df, field_names).filter(
        f"NOT {is_well_quoted('record')}"
    )


def count_escape_differences(
    records_df: DataFrame, field_names: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """For each `column_name`, count how many of the validly quoted `n_records` are misparsed with backslash escaping."""
    quoted_columns = [identifier(name) for name in columns]
    valid_df = parse_records(records_df.select("record"), field_names, columns).filter(
        f"status <> '{BAD_QUOTES}'"
    )
    comparison_df = parse_records(
        valid_df.selectExpr("record", f"struct({', '.join(quoted_columns)}) AS _true"),
        field_names,
        columns,
        BACKSLASH,
    )
    totals_df = comparison_df.selectExpr(
        "count(*) AS n_records",
        *(f"count_if(NOT {c} <=> _true.{c}) AS {c}" for c in quoted_columns),
    )
    return totals_df.unpivot(
        "n_records", quoted_columns, "column_name", "n_changed"
    ).selectExpr(
        "column_name",
        "n_records",
        "n_changed",
        "try_divide(n_changed, n_records) AS changed_share",
    )
