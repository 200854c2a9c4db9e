"""Check that approximate statistics are within their stated error bounds of the exact values."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from mendwood.operators import feature_stats
from mendwood.plans import feature_reports
from mendwood.plans.sql import load_expected_sql
from mendwood.spec import Kind, TableSpec
from tests.helpers import expected_result, run_duckdb_query


@pytest.fixture(scope="module", params=["large", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return f"{data_root}/sf0.1" if request.param == "large" else awkward_dir


@pytest.fixture(scope="module")
def term_counts(data_dir):
    """Return exact term counts keyed by text column and class."""
    query = f"""SELECT text_column, gender, term, count(*) AS n
        FROM ({load_expected_sql("term_occurrences")}) JOIN ({load_expected_sql("clean_profiles")}) USING (row_id) GROUP BY ALL"""
    counts_by_group = defaultdict(Counter)
    for row in run_duckdb_query(data_dir, query).to_pylist():
        counts_by_group[row["text_column"], row["gender"]][row["term"]] = row["n"]
    return counts_by_group


def test_approx_bin_thresholds(spark, data_dir):
    cleaned_table = expected_result(data_dir, "clean_profiles")
    thresholds_pdf = (
        feature_reports.approx_bin_thresholds(spark, data_dir)
        .toPandas()
        .sort_values("cut_no")
    )
    assert len(thresholds_pdf) == 5 * 159
    for feature, feature_pdf in thresholds_pdf.groupby("feature"):
        values = np.sort(cleaned_table[feature].to_numpy())
        thresholds = feature_pdf.threshold.to_numpy()
        assert np.isin(thresholds, values).all() and (np.diff(thresholds) >= 0).all()
        assert (
            np.searchsorted(values, thresholds, "left")
            <= (feature_pdf.cut_no / 160 + 0.001) * len(values) + 1
        ).all()
        assert (
            np.searchsorted(values, thresholds, "right")
            >= (feature_pdf.cut_no / 160 - 0.001) * len(values) - 1
        ).all()


def test_approx_vocabulary_size(spark, data_dir, term_counts):
    counts_by_group = defaultdict(Counter, term_counts)
    for (column, _), counts in term_counts.items():
        counts_by_group[column, "all"].update(counts)
    estimates = feature_reports.approx_vocabulary_size(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(counts_by_group)
    for row in estimates:
        exact_counts = counts_by_group[row[:2]]
        assert row.n_occurrences == exact_counts.total()
        assert abs(row.approx_terms - len(exact_counts)) <= 0.05 * len(exact_counts) + 2
        assert row.terms_per_bucket == row.approx_terms / 1000


def test_approx_frequent_terms(spark, data_dir, term_counts):
    estimates = feature_reports.approx_frequent_terms(spark, data_dir).collect()
    for group, exact_counts in term_counts.items():
        total, rows = exact_counts.total(), [
            row for row in estimates if row[:2] == group
        ]
        assert {term for term, n in exact_counts.items() if n >= 0.002 * total} <= {
            row.term for row in rows
        }
        for row in rows:
            assert (
                row.group_occurrences == total
                and exact_counts[row.term] >= 0.001 * total
            )
            assert abs(row.approx_count - exact_counts[row.term]) <= 0.001 * total


def test_sketches_merge_across_partitions_within_error_bounds(spark):
    """Each partition has far more terms than a sketch can hold, and frequent terms are spread across partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spec = TableSpec(label="y", inputs={"note": Kind.TEXT}, stop_words=())
    note_expr = """CASE WHEN id % 500 = 0 THEN 'everywhere' WHEN id < 2005 THEN 'early' WHEN id > 999000 THEN 'too_rare'
                   ELSE string(id) END"""
    df = session.range(0, 1_000_000, numPartitions=10).selectExpr(
        "'a' AS y", f"{note_expr} AS note"
    )

    approx_counts = {
        row.term: row.approx_count
        for row in feature_stats.find_frequent_terms(df, spec).collect()
    }
    assert approx_counts == pytest.approx({"everywhere": 2000, "early": 2000}, abs=500)
    vocabulary_sizes = [
        row.approx_terms
        for row in feature_stats.estimate_vocabulary_size(df, spec).collect()
    ]
    assert vocabulary_sizes == pytest.approx([995_004] * 2, rel=0.05)
