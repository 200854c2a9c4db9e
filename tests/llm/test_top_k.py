from operator import mul

import numpy as np
import pytest
from pyspark.sql import functions as F

from mendwood.llm import jobs, sql
from mendwood.llm.top_k import (
    TilingSettings,
    quantise_vector,
    search_tile,
    segment_lengths,
    segment_statistics,
    prune_candidates,
    top_inner_products,
)
from mendwood.local import create_local_dataframe
from tests.helpers import assert_same_table, explain_plan, sorted_rows, run_duckdb_query


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -score


def search(spark, queries, candidates, k, tiling=TilingSettings()):
    queries_df = create_local_dataframe(
        spark, queries, "query_id long, vector array<long>"
    ).withColumn("id", F.lit("x"))
    candidates_df = create_local_dataframe(
        spark, candidates, "vec_id long, vector array<long>"
    ).withColumn("score", F.lit("x"))
    return sorted_rows(top_inner_products(queries_df, candidates_df, k, tiling))


def test_bounds_tighten_from_coarse_to_fine_and_never_exceed_the_distance():
    first, second = np.random.default_rng(0).integers(-100, 100, (2, 500, 70))
    differences = [
        segment_statistics(first, n) - segment_statistics(second, n)
        for n in segment_lengths(70)
    ]
    bounds = [(difference**2).sum(axis=1) for difference in differences]
    assert (
        len(bounds) == 3
        and (
            np.diff([*bounds, ((first - second) ** 2).sum(axis=1)], axis=0) > -1e-6
        ).all()
    )


def test_bounds_prune_most_candidates():
    vectors = np.random.default_rng(0).normal(0, 30, (5000, 64)).astype(np.int64)
    scores = vectors[:20] @ vectors.T
    thresholds = np.sort(scores)[:, -5]
    levels = [segment_statistics(vectors, length) for length in segment_lengths(64)]
    rows, columns = prune_candidates(
        [level[:20] for level in levels], levels, thresholds - 1e-6
    )
    assert (
        len(rows) < 0.3 * scores.size
        and (scores[rows, columns] >= thresholds[rows]).sum() == 100
    )


@pytest.mark.parametrize(
    ("dimension", "limit"), [(1, 3), (3, 2), (33, 100), (200, 10**8)]
)
def test_tile_search_matches_brute_force(dimension, limit):
    vectors = np.random.default_rng(dimension).integers(-limit, limit, (700, dimension))
    rows = list(enumerate(vectors.tolist()))
    actual = zip(*search_tile(np.arange(9), vectors[:9], np.arange(700), vectors, 5))
    assert list(actual) == [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows[:9], rows, 5)
    ]


def test_score_threshold_keeps_ties_and_drops_lower_scores():
    candidates = np.array([[1], [2], [3], [2]])
    _, ids, scores = search_tile(
        np.array([9]), np.array([[1]]), np.arange(4), candidates, 5, np.array([2])
    )
    assert list(zip(ids, scores)) == [(2, 3), (1, 2), (3, 2)]


@pytest.mark.parametrize(
    "tiling",
    [TilingSettings(8, 40), TilingSettings(2, 40, lane_blocks=6, wave_growth=2)],
)
def test_multi_tile_search_handles_duplicate_vectors(spark, tiling):
    vectors = np.random.default_rng(1).integers(-9, 9, (300, 12))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    assert search(spark, rows[::10], rows, 5, tiling) == list(
        brute_force_top_k(rows[::10], rows, 5)
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    valid_rows = [(0, [1, 2]), (1, [3]), (2, []), (3, [-1, -1, 9]), (3, [-1, -1, 9])]
    invalid_rows = [(None, [9, 9]), (4, None), (5, [9, None]), (6, [2**40, 2**40])]
    actual = search(
        spark,
        [valid_rows[0], valid_rows[0], *invalid_rows],
        valid_rows + invalid_rows,
        9,
    )
    assert actual == list(brute_force_top_k(valid_rows[:1], valid_rows, 9))
    assert search(spark, [], valid_rows, 5) == search(spark, valid_rows, [], 5) == []


def test_handles_skewed_vector_lengths(spark):
    rows = [
        (0, [1] * 200_000),
        *((vec_id, [vec_id % 7, 3]) for vec_id in range(1, 4000)),
        (4000, [2] * 100_000),
    ]
    assert search(spark, rows[:3], rows, 5) == list(
        brute_force_top_k(rows[:3], rows, 5)
    )


def test_non_finite_components_become_null(spark):
    vectors_df = create_local_dataframe(
        spark,
        [([0.5, -0.001, float("nan"), float("inf"), None, 3e38],)],
        "x array<float>",
    )
    assert vectors_df.select(quantise_vector("x", 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_job_matches_sql_without_cartesian_or_broadcast_join(spark, sample_dir):
    result_df = jobs.search_embeddings(spark, sample_dir)
    assert_same_table(
        result_df, run_duckdb_query(sample_dir, sql.TOP_INNER_PRODUCTS_SQL)
    )
    assert not any(
        node in explain_plan(result_df) for node in ("Cartesian", "Broadcast")
    )
