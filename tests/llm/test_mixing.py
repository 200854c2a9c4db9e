from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mendwood.llm import jobs, mixing
from mendwood.llm.mix_schedule import (
    MixSchedule,
    allocate_capped_shares,
    permute_indices,
)
from mendwood.llm.mixing import MixSettings, mix_sources
from tests.helpers import sorted_rows
from tests.llm.corpus import documents, make_prose, with_conflicting_columns

SMALL_MIX_SETTINGS = MixSettings(block_length=16, shard_blocks=8)


def make_traceable_documents(spark):
    """Create documents whose tokens encode their document ID and position. Half the documents share one source."""
    sources = ["big", "big", "small", None]
    texts = [
        " ".join(f"{doc_id}.{position}" for position in range(1 + doc_id * 7 % 45))
        for doc_id in range(80)
    ]
    return documents(
        spark,
        [
            (doc_id, text, "en", sources[doc_id % 4])
            for doc_id, text in enumerate(texts)
        ],
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    assert allocate_capped_shares([5, 2, 1, 0], [10, 50, 1000, 7], 100).tolist() == [
        10,
        50,
        40,
        0,
    ]
    assert allocate_capped_shares([1, 1], [3, 0], 100).tolist() == [3, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000])
def test_permutations_are_one_to_one(size):
    first, second = (
        permute_indices(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        )
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or (first != second).any()


def test_shards_are_full_and_approximate_source_weights():
    quotas = np.array([600_000, 300_000, 100_000, 0])
    schedule = MixSchedule(
        np.array([400_000, 900_000, 50_000, 0]), quotas, 10, 1000, seed=3
    )
    offsets, counts = map(
        np.array, zip(*map(schedule.source_counts, range(schedule.n_shards)))
    )
    assert (counts.sum(axis=1) == 1000).all() and (
        counts.sum(axis=0) * 10 == quotas
    ).all()
    assert (offsets == np.cumsum(counts, axis=0) - counts).all()
    assert 0 < np.abs(counts - quotas / 1000).max() < 90


def test_usage_blocks_and_documents_have_consistent_token_counts(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LANE_DOCUMENTS", 7)
    mix = mix_sources(
        make_traceable_documents(spark),
        {"big": 1, "small": 9, None: 1},
        SMALL_MIX_SETTINGS,
    )
    usage = mix.usage().collect()
    blocks = mix.blocks().collect()
    token_counts = Counter(token for block in blocks for token in block.tokens)
    assert token_counts == Counter(
        token for row in mix.documents().collect() for token in row.text.split()
    )
    assert max(token_counts.values()) == 2
    assert sorted_rows(mix.packed_usage()) == sorted_rows(mix.usage())
    tokens_per_doc = Counter(
        int(token.split(".")[0]) for token in token_counts.elements()
    )
    assert {row.doc_id: row.taken for row in usage if row.taken} == tokens_per_doc
    for source, target in {(row.source, row.target) for row in usage}:
        assert sum(row.taken for row in usage if row.source == source) == round(target)
        assert (
            sum(len(block.tokens) != 16 for block in blocks if block.source == source)
            <= 2
        )
    assert sorted(8 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )


def test_mix_depends_on_seed_but_not_partitioning(spark):
    def collect_usage(docs, seed):
        return sorted_rows(
            mix_sources(
                docs, jobs.cyclic_weights, MixSettings(0.5, 2, 16, 8, seed), ["doc_id"]
            ).usage()
        )

    docs = make_traceable_documents(spark)
    assert (
        collect_usage(docs.repartition(5), 0)
        == collect_usage(docs.coalesce(1), 0)
        != collect_usage(docs, 1)
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    long_text = make_prose(1, 100_000)
    rows = [
        (None, "a b"),
        (1, None),
        (2, " ", "en", "blank"),
        (3, "\tc  d\n"),
        (3, "\tc  d\n"),
        (4, long_text),
    ]
    rows += [(5, "x", "en", "unweighted")]
    docs = with_conflicting_columns(
        documents(spark, rows), "size", "offset", "order", "name", "ranges"
    )
    mix = mix_sources(docs, {"web": 1, "blank": 1}, MixSettings(budget=3))
    expected_usage = [
        (None, 2, 4),
        (1, 0, 0),
        (2, 0, 0),
        (3, 2, 4),
        (3, 2, 4),
        (4, 100_000, 200_000),
        (5, 1, 0),
    ]
    assert sorted_rows(mix.usage().select("doc_id", "size", "taken")) == expected_usage
    assert (
        sorted_rows(mix.packed_usage().select("doc_id", "size", "taken"))
        == expected_usage
    )
    selected_df = docs.filter("source = 'web' AND text IS NOT NULL")
    assert sorted_rows(mix.documents()) == sorted_rows(selected_df.union(selected_df))


def test_handles_empty_input(spark):
    mix = mix_sources(documents(spark, []), jobs.cyclic_weights)
    assert (
        mix.usage().collect()
        == mix.documents().collect()
        == mix.blocks().collect()
        == []
    )


def test_job_counts_tokens_packed_into_blocks(spark, tmp_path, monkeypatch):
    documents(spark, [(0, "a b c d e f")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted_rows(jobs.mix_documents(spark, str(tmp_path))) == [(0, 6, 6, 9, 9)]
    monkeypatch.setattr(mixing, "_within", lambda words, span: F.slice(words, 1, 1))
    assert sorted_rows(jobs.mix_documents(spark, str(tmp_path))) == [(0, 6, 6, 9, 2)]


def test_job_meets_per_source_token_targets(spark, sample_dir):
    usage_df = jobs.mix_documents(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id"
    )
    agg_exprs = map(
        F.expr,
        (
            "sum(size)",
            "max(source_size)",
            "max(target)",
            "sum(taken)",
            "max(taken - 2 * size)",
        ),
    )
    _, sizes, source_sizes, targets, sampled_counts, excess = map(
        np.array, zip(*sorted_rows(usage_df.groupBy("source").agg(*agg_exprs)))
    )
    assert (
        (sizes == source_sizes).all()
        and (excess <= 0).all()
        and np.abs(sampled_counts - targets).max() <= 0.5
    )
    assert targets.sum() == pytest.approx(1.5 * sizes.sum())
    weights = np.resize([5, 2, 1], len(sizes))
    assert targets == pytest.approx(
        np.minimum(weights * (targets / weights).max(), 2 * sizes)
    )
