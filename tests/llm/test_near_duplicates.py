import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mendwood.llm import alignment
from mendwood.llm.components import ROWS_PER_TASK, NarrowTables, connected_components
from mendwood.llm.near_duplicates import drop_near_duplicates, find_duplicate_clusters
from mendwood.llm.order_minhash import (
    SimilaritySettings,
    extract_kmers,
    compute_sketches,
)
from mendwood.llm.rare_kmers import find_rarest_shared_kmers
from mendwood.local import create_local_dataframe
from tests.helpers import sorted_rows
from tests.llm.corpus import (
    documents,
    make_numbered_documents,
    make_prose,
    with_conflicting_columns,
)


def edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(second, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def brute_force_classes(texts):
    token_lists = [text.lower().split() for text in texts]
    kmers = [
        [tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))]
        for tokens in token_lists
    ]
    cluster_ids = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(kmers), 2):
        is_candidate = cluster_ids[i] != cluster_ids[j] and 2 * len({*a} & {*b}) > len(
            {*a}
        )
        if is_candidate and 5 * edit_distance(a, b) <= max(len(a), len(b)):
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def make_near_duplicate(text, seed, n_edits):
    """Generate a near-duplicate of the text by randomly replacing, inserting and deleting words."""
    rng, words = random.Random(seed), text.split()
    for i in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"edit{seed}x{i}"
        ] * rng.randint(0, 1)
    return " ".join(words)


@settings(deadline=None, max_examples=500)
@given(st.text("abc", max_size=25), st.text("abc", max_size=25), st.integers(0, 26))
def test_banded_edit_distance_matches_full_edit_distance(first, second, max_edits):
    distance = edit_distance(first, second)
    assert alignment.banded_edit_distance(first, second, max_edits) == (
        distance if distance <= max_edits else None
    )


def test_band_widens_for_long_sequences():
    first = list(range(20_000))
    second = [-1 if value % 7 == 0 else value for value in first]
    assert alignment.banded_edit_distance(first, second, 4000) == 2858
    assert alignment.banded_edit_distance(first, second, 2857) is None


def test_sketches_are_sensitive_to_order_and_repetition():
    lines = make_prose(1, 3600).split("\n")
    texts = [
        "\n".join(lines),
        "\n".join(lines).upper(),
        "\n".join(reversed(lines)),
        "\n".join(lines * 3),
    ]
    sketches = compute_sketches(
        extract_kmers(pa.array(texts), 5), SimilaritySettings(n_sketches=400)
    )
    uppercase_similarity, reordered_similarity, repeated_similarity = (
        sketches[1:] == sketches[0]
    ).mean(axis=1)
    assert (
        uppercase_similarity == 1
        and reordered_similarity < 0.05
        and repeated_similarity < 0.1
    )


def test_pairs_at_similarity_threshold_share_a_sketch():
    originals = [make_prose(seed, 254).split() for seed in range(200)]
    near_duplicates = [
        [
            "other" if position % 25 == 12 else word
            for position, word in enumerate(words)
        ]
        for words in originals
    ]
    kmer_batches = (
        extract_kmers(pa.array(map(" ".join, batch)), 5)
        for batch in (originals, near_duplicates)
    )
    original_sketches, duplicate_sketches = (
        compute_sketches(kmers, SimilaritySettings()) for kmers in kmer_batches
    )
    assert (original_sketches == duplicate_sketches).any(axis=1).all()


def test_rarest_kmers_bucket_near_duplicates_and_ignore_boilerplate(spark):
    boilerplate_texts = [
        f"{make_prose(0, 60)} {make_prose(seed, 40)}" for seed in range(1, 21)
    ]
    texts_df = create_local_dataframe(
        spark,
        enumerate(
            boilerplate_texts
            + [make_near_duplicate(text, 1, 2) for text in boilerplate_texts[:5]]
        ),
        "node long, text string",
    )
    single_block_rows, multi_block_rows = (
        sorted_rows(
            find_rarest_shared_kmers(texts_df, SimilaritySettings(), block_size)
        )
        for block_size in (10**6, 2000)
    )
    buckets = {
        tuple(node for node, node_bucket in single_block_rows if node_bucket == bucket)
        for _, bucket in single_block_rows
    }
    assert single_block_rows == multi_block_rows and {
        nodes for nodes in buckets if len(nodes) > 1
    } == {(n, n + 20) for n in range(5)}
    assert (
        find_rarest_shared_kmers(texts_df.limit(1), SimilaritySettings()).collect()
        == []
    )


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = np.random.default_rng(1).permutation(24).tolist()
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(100, 200))]
    roots_df = connected_components(
        create_local_dataframe(spark, edges, "node long, other long"), NarrowTables(2)
    )
    assert sorted_rows(roots_df) == [
        *((node, 0) for node in range(1, 24)),
        *((node, 100) for node in range(101, 200)),
    ]


def test_task_count_scales_with_row_count_beyond_default_parallelism(spark):
    assert (
        NarrowTables.for_rows(spark, 0).n_tasks == spark.sparkContext.defaultParallelism
    )
    assert NarrowTables.for_rows(spark, 50_000 * ROWS_PER_TASK + 1).n_tasks == 50_001


@pytest.mark.parametrize("slice_texts", [256, 2])
def test_clusters_match_brute_force_regardless_of_slice_size(spark, slice_texts):
    base_text = make_prose(0, 100)
    boilerplate = make_prose(1, 70)
    edit_chain = [make_prose(2, 100)]
    for step in range(8):
        edit_chain.append(make_near_duplicate(edit_chain[-1], step, 4))
    boilerplate_texts = [
        f"{boilerplate} {make_prose(seed, 22)}" for seed in range(100, 130)
    ]
    lines = make_prose(3, 72).split("\n")
    texts = [
        *(make_near_duplicate(base_text, seed, seed % 9) for seed in range(40)),
        *edit_chain,
        *boilerplate_texts,
        *(make_near_duplicate(text, 7, 2) for text in boilerplate_texts[::3]),
        *(make_prose(seed, 60) for seed in range(10, 20)),
        " ".join(lines),
        " ".join(reversed(lines)),
    ]
    random.Random(5).shuffle(texts)
    clusters_df = find_duplicate_clusters(
        make_numbered_documents(spark, texts), slice_texts=slice_texts
    )
    assert [row[1] for row in sorted_rows(clusters_df)] == brute_force_classes(texts)


def test_handles_edge_cases_and_conflicting_columns(spark):
    long_text = make_prose(1, 60_000)
    duplicate_text = make_prose(2, 50)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (5, "A  b"),
        (6, "a c"),
        (7, long_text),
        (8, make_near_duplicate(long_text, 1, 300)),
    ]
    rows += [
        (None, duplicate_text),
        (9, duplicate_text),
        (9, duplicate_text),
        (9, make_prose(3, 50)),
        (None, make_prose(4, 50)),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "node", "root", "count", "row", "class_id"
    )
    assert sorted_rows(find_duplicate_clusters(docs)) == [
        (None, None, 1, True),
        (None, 9, 3, False),
        *[
            (1, 1, 3, True),
            (2, 1, 3, False),
            (3, 1, 3, False),
            (4, 4, 2, True),
            (5, 4, 2, False),
            (6, 6, 1, True),
        ],
        *[
            (7, 7, 2, True),
            (8, 7, 2, False),
            (9, 9, 1, True),
            (9, 9, 3, True),
            (9, 9, 3, True),
        ],
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row[0] for row in sorted_rows(deduplicated_df)] == [None, 1, 4, 6, 7, 9, 9]


def test_handles_empty_input(spark):
    assert find_duplicate_clusters(documents(spark, [])).collect() == []
