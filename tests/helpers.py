"""Test helpers for comparing tables and inspecting query plans."""

import contextlib
import io
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from mendwood.plans.sql import load_expected_sql


def run_duckdb_query(data_dir, query):
    """Run a DuckDB query against the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def expected_result(data_dir, query_name):
    return run_duckdb_query(data_dir, load_expected_sql(query_name))


def _normalize_table(table):
    """Cast timestamps to epoch microseconds and sort the table."""
    columns = {
        name: column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for name, column in zip(table.column_names, table.columns)
    }
    sort_cols = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_cols])


def assert_same_table(actual_df, expected):
    """Assert that a DataFrame matches an Arrow table in column names, types and rows, with a tolerance for floats."""
    actual = _normalize_table(actual_df.toArrow())
    expected = _normalize_table(expected)
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-12,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: got {actual_row}, wanted {expected_row}"
            )


def sorted_rows(df):
    """Collect the rows of `df` as a sorted list of tuples, with nulls first."""
    return sorted(
        (tuple(row) for row in df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def explain_plan(df, mode="formatted"):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()
