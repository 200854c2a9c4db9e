import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mendwood.llm import jobs, sql
from mendwood.llm.quality import (
    STATISTIC_COLUMNS,
    drop_low_quality,
    evaluate_quality,
    text_statistics,
)
from mendwood.llm.robust_covariance import (
    GRID_STEP,
    chi_squared_quantile,
    fit_estimates,
)
from mendwood.local import create_local_dataframe
from tests.helpers import assert_same_table, explain_plan, sorted_rows, run_duckdb_query
from tests.llm.corpus import (
    documents,
    make_numbered_documents,
    make_prose,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_statistics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + k
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "b ",
        "ab ",
        "a\n",
        "\n",
        "\r\n",
        "\x0b",
        "\x0c",
        "\t",
        "\xa0",
        "\x1c",
        "🙂# ",
        "<|> ",
        "É ",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 60)) for n in range(600)] + [
        "a a a a",
        make_prose(1, 150_000),
    ]
    stats_df = make_numbered_documents(spark, texts).select(
        "doc_id", F.inline(F.array(text_statistics("text")))
    )
    actual_df = stats_df.select("doc_id", *STATISTIC_COLUMNS)
    assert [row[1:] for row in sorted_rows(actual_df)] == [
        brute_force_statistics(text) for text in texts
    ]


def test_chi_squared_quantiles():
    assert chi_squared_quantile(0.975, 7) == pytest.approx(16.0128, abs=1e-3)
    assert chi_squared_quantile(0.5, 2) == pytest.approx(2 * np.log(2))


def test_estimates_are_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.8, 0], [0.8, 1, 0], [0, 0, 4]])
    clean = rng.multivariate_normal([1, 2, 3], covariance, 6000)
    contaminated = np.vstack([clean[:4000] - 10, np.full((2000, 3), 20)])
    groups = (np.rint(np.array([clean, contaminated]) / GRID_STEP) * GRID_STEP).tolist()
    rows = [(group, point) for group, points in enumerate(groups) for point in points]
    clean_fit, contaminated_fit = sorted_rows(
        fit_estimates(
            create_local_dataframe(spark, rows, "group long, point array<double>"),
            [0.01] * 3,
            0.6,
        )
    )
    np.testing.assert_allclose(
        [clean_fit[1], contaminated_fit[1]], [[1, 2, 3], [-9, -8, -7]], atol=0.15
    )
    estimated_covariance = np.linalg.inv(np.reshape(clean_fit[2], (3, 3)))
    np.testing.assert_allclose(estimated_covariance, covariance, rtol=0.15, atol=0.15)
    assert clean_fit[3] == pytest.approx(np.linalg.slogdet(estimated_covariance)[1])


def test_outliers_are_detected_per_group(spark):
    def make_tabular_text(seed):
        return make_prose(seed, 120).replace(" ", " | ")

    rows = [(n, make_prose(n, 60 + 9 * n), "en", "web") for n in range(150)]
    rows += [(n, make_tabular_text(n), "en", None) for n in range(150, 210)]
    rows += [
        (210, make_prose(0, 99), "en", "rare"),
        (211, make_prose(1, 99), None, "rare"),
    ]
    low_quality_texts = [
        make_tabular_text(1),
        make_prose(2, 99).upper(),
        " ".join(map(str, range(1000, 1100))),
    ]
    rows += [(-1, text, "en", "web") for text in low_quality_texts * 20]
    rows += [
        (-2, make_tabular_text(3), "en", "rare"),
        (-3, make_tabular_text(4), None, "rare"),
    ]
    assert [
        row[0] for row in sorted_rows(drop_low_quality(documents(spark, rows)))
    ] == list(range(212))


def test_handles_edge_cases_and_conflicting_columns(spark):
    text = make_prose(1, 80)
    rows = [
        (None, text, None, None),
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (4, "one two three " * 40),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "n_words", "group", "point", "a.b"
    )
    quality_df = evaluate_quality(docs, carry=["doc_id", "kept", "group", "a.b"])
    assert sorted_rows(
        quality_df.select(
            "doc_id", "group", "base_failed", "kept", F.isnull("distance")
        )
    ) == [
        (doc_id, "x", not should_pass, should_pass, not should_pass)
        for (doc_id, *_), should_pass in zip(
            rows, [True, False, False, True, True, False]
        )
    ]


def test_handles_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_job_matches_sql_statistics_and_quality_labels(spark, sample_dir):
    quality_df = jobs.screen_documents(spark, sample_dir)
    assert_same_table(
        quality_df.drop("kept", "distance"),
        run_duckdb_query(sample_dir, sql.TEXT_STATISTICS_SQL),
    )
    labelled_df = quality_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    assert sorted_rows(labelled_df.select("quality", "kept").distinct()) == [
        (0, False),
        (1, True),
    ]
    assert not any(node in explain_plan(quality_df) for node in ("Python", "Arrow"))
