import math
import re
import string
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mendwood.llm import elias_fano, jobs, language_model, parcels, sql
from mendwood.llm.language_model import LanguageModel, NgramSettings
from mendwood.llm.ngram_trie import CODEBOOK, quantise
from tests.helpers import assert_same_table, sorted_rows, run_duckdb_query
from tests.llm.corpus import documents, make_numbered_documents, make_prose

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokens_of(text):
    return [
        " start",
        *re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP)),
        " end",
    ]


def brute_force_scores(training_texts, texts, order, discount=0.75):
    """Yield reference scores for each text using interpolated absolute discounting on in-memory n-gram counts."""
    counts = Counter(
        tuple(tokens[start : start + n])
        for tokens in map(tokens_of, training_texts)
        for n in range(1, order + 1)
        for start in range(len(tokens) - n + 1)
    )
    successor_counts = Counter(ngram[:-1] for ngram in counts)
    unigram_counts = [
        count
        for ngram, count in counts.items()
        if len(ngram) == 1 and ngram != (" start",)
    ]

    def round_to_codebook(probability):
        return CODEBOOK[quantise(np.array(probability))] if probability > 0 else 0

    for tokens in map(tokens_of, texts):
        base_score = score = 0
        for position, token in enumerate(tokens[1:], start=1):
            probability = (counts[token,] + 0.5) / (
                sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
            )
            base_score += math.log10(probability)
            for n in range(1, min(order, position + 1)):
                if context_count := counts[
                    context := tuple(tokens[position - n : position])
                ]:
                    discounted = round_to_codebook(
                        (counts[*context, token] - discount) / context_count
                    )
                    probability = (
                        discounted
                        + round_to_codebook(
                            discount * successor_counts[context] / context_count
                        )
                        * probability
                    )
            score += math.log10(probability)
        yield len(tokens) - 1, sum(
            counts[token,] > 0 for token in tokens[1:]
        ), base_score, score


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**45)),
    st.lists(st.integers(0, 50) | st.integers(0, 2**46)),
)
def test_elias_fano_supports_indexing_and_successor_lookup(values, targets):
    values = np.array(sorted(values), np.int64)
    targets = np.array([*targets, *values], np.int64)
    sequence = elias_fano.EliasFano(elias_fano.encode(values))
    assert sequence[np.arange(len(sequence))].tolist() == values.tolist()
    indices, is_equal = sequence.successor(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_equal.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2048, 100_000))
    assert 8 * len(elias_fano.encode(values)) / len(values) < 12.1


@settings(deadline=None)
@given(st.lists(st.integers(1, 150), min_size=1, max_size=5), st.integers(1, 62))
def test_pack_unpack_round_trip(sizes, bits):
    sizes, rng = np.array(sizes), np.random.default_rng(bits)
    rows = [
        sorted(zip(rng.integers(3, size=size), rng.integers(2**bits, size=size)))
        for size in sizes
    ]
    columns = list(np.concatenate(rows).T)
    assert np.array_equal(
        parcels.unpack_sorted(parcels.pack_sorted(columns, sizes), sizes), columns
    )
    assert np.array_equal(
        parcels.unpack_varints(
            parcels.pack_varints(columns[1], sizes)[-1:], sizes[-1:]
        ),
        columns[1][-sizes[-1] :],
    )


@pytest.mark.parametrize(
    ("model_settings", "n_ranked"),
    [
        (NgramSettings(), 1 << 20),
        (NgramSettings(4, shard_tokens=700, block_bytes=5000), 30),
        (NgramSettings(1), 0),
    ],
)
def test_scores_match_brute_force_regardless_of_sharding(
    spark, monkeypatch, model_settings, n_ranked
):
    monkeypatch.setattr(language_model, "MAX_RANKED_WORDS", n_ranked)
    skewed_text = " ".join(f"of the {word}" for word in make_prose(99, 900).split())
    training_texts = [
        *(make_prose(seed, 80) for seed in range(30)),
        skewed_text,
        "a a a a a a " * 60,
        None,
        "",
        "Été\x0bÉTÉ été",
    ] * 2
    texts = [
        *training_texts,
        make_prose(50, 20_000),
        "of the unseen of",
        " \t",
        "THE the",
        "x",
    ]
    model = LanguageModel.fit(
        make_numbered_documents(spark, training_texts), model_settings
    )
    assert (len(model.router.hot_keys) > 3) == (model.router.n_shards > 1)
    actual = [
        row[1:]
        for row in sorted_rows(model.score(make_numbered_documents(spark, texts)))
    ]
    np.testing.assert_allclose(
        actual,
        list(brute_force_scores(training_texts, texts, model_settings.order)),
        rtol=1e-9,
    )


def test_quantisation_error_is_within_tolerance():
    exact = 10 ** -np.linspace(0, 8, 1000)
    assert np.abs(np.log10(CODEBOOK[quantise(exact)] / exact)).max() < 0.05


def test_saved_model_handles_edge_cases_and_conflicting_columns(spark, tmp_path):
    docs = documents(spark, [(None, "a b"), (1, None), (2, "a b"), (2, "a b")])
    docs = docs.withColumns(
        {name: F.lit("x") for name in ("score", "block", "shard", "size")}
    )
    model = LanguageModel.fit(docs, folder=str(tmp_path / "model"))
    scores = sorted_rows(LanguageModel.load(spark, str(tmp_path / "model")).score(docs))
    assert [row[:3] for row in scores] == [
        (None, 3, 3),
        (1, 1, 1),
        (2, 3, 3),
        (2, 3, 3),
    ]
    assert scores[0][1:] == pytest.approx(
        next(brute_force_scores(["a b"] * 3 + [None], ["a b"], 3))
    )
    assert model.score(docs.limit(0)).count() == 0
    with pytest.raises(FileExistsError):
        LanguageModel.fit(docs, folder=str(tmp_path / "model"))


def test_fit_handles_empty_input(spark):
    model = LanguageModel.fit(documents(spark, []))
    assert sorted_rows(model.score(make_numbered_documents(spark, ["a b"]))) == [
        (0, 3, 0, 0.0, 0.0)
    ]


def test_job_matches_sql_base_scores_and_beats_baseline_on_held_out_texts(
    spark, sample_dir
):
    scores_df = jobs.score_documents(spark, sample_dir).cache()
    assert_same_table(
        scores_df.drop("score"), run_duckdb_query(sample_dir, sql.BASE_SCORES_SQL)
    )
    base_score, score = (
        scores_df.filter("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    )
    assert score > 0.9 * base_score
