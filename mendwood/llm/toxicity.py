"""Toxicity scoring with a classifier chain over hashed words and word prefixes.

The chain is fitted on a bounded sample of the labelled texts. Spark counts all features in the sample and selects the
few thousand most predictive of each category; only those are collected for the solver on the driver. The fitted
weights are shipped in the task closure, so scoring a corpus takes one pass and no shuffle. Each text is scored both as
a whole and in overlapping windows that cover it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mendwood.functions.quoting import identifier
from mendwood.functions.text import lower_case
from mendwood.llm.batches import (
    sizes_to_offsets,
    build_list_array,
    prepare_text_tasks,
    mix_hash64,
    slice_text_batch,
)
from mendwood.llm.classifier_chain import (
    NO_FOLD,
    ChainSettings,
    SelectedFeatures,
    Features,
    Link,
    predict_chain_probabilities,
    fit_chain,
)
from mendwood.llm.words import tokenize_texts, hash_words
from mendwood.local import create_local_dataframe
from mendwood.workspace import scratch_tables, materialize

FEATURE_BITS = 22
# Prefixes of these lengths let one feature match all inflections and compounds of a word.
PREFIX_LENGTHS = (4, 5, 6, 8)
# Features are down-weighted in texts with more words than this, since longer texts have more chance matches.
SHORT_TEXT_WORDS = 100
# Window stride in words. Windows are twice this long, so any passage up to this length fits within one window.
WINDOW_STEP = 100
SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class TrainingSampleLimits:
    """Limits on the number and total byte size of the distinct labelled texts used for training."""

    max_texts: int = 20_000
    max_bytes: int = 32 << 20


class _FeatureOccurrences(NamedTuple):
    """The text index, word position and feature index of each occurrence, plus the word count of each text."""

    rows: np.ndarray
    places: np.ndarray
    columns: np.ndarray
    n_words: np.ndarray


def _normalize_text() -> Column:
    """Lowercase the `text` column and replace punctuation and symbols with spaces."""
    lowercased = F.expr(lower_case("make_valid_utf8(coalesce(text, ''))"))
    return F.regexp_replace(lowercased, r"[^\p{L}\p{M}\p{N} ]+", " ")


def _build_feature_mask(columns: np.ndarray | slice) -> np.ndarray:
    feature_mask = np.zeros(1 << FEATURE_BITS, bool)
    feature_mask[columns] = True
    return feature_mask


def _find_feature_occurrences(
    texts: pa.Array, feature_mask: np.ndarray
) -> _FeatureOccurrences:
    words, matches = tokenize_texts(texts), []
    for length in (0, *PREFIX_LENGTHS):
        terms = (
            pc.utf8_slice_codeunits(words.distinct, 0, length)
            if length
            else words.distinct
        )
        columns = (
            mix_hash64(hash_words(terms) + np.uint64(length))
            >> np.uint64(64 - FEATURE_BITS)
        ).astype(np.int64)
        positions = np.flatnonzero(feature_mask[columns][words.indices])
        matches.append((positions, columns[words.indices[positions]]))
    positions, columns = map(np.concatenate, zip(*matches))
    rows = np.repeat(np.arange(len(texts)), words.n_words)[positions]
    return _FeatureOccurrences(
        rows, positions - sizes_to_offsets(words.n_words)[rows], columns, words.n_words
    )


def _build_count_features(
    rows: np.ndarray, columns: np.ndarray, n_words: np.ndarray
) -> Features:
    flat_indices, counts = np.unique(rows << FEATURE_BITS | columns, return_counts=True)
    rows, columns = np.divmod(flat_indices, 1 << FEATURE_BITS)
    length_norm = (SHORT_TEXT_WORDS / np.maximum(n_words, SHORT_TEXT_WORDS)) ** 0.25
    values = ((1 + np.log(counts)) * length_norm[rows]).astype(np.float32)
    return Features(
        rows.astype(np.int32),
        columns.astype(np.int32),
        values,
        len(n_words),
        1 << FEATURE_BITS,
    )


def _build_document_features(occurrences: _FeatureOccurrences) -> Features:
    return _build_count_features(
        occurrences.rows, occurrences.columns, occurrences.n_words
    )


def _build_window_features(
    occurrences: _FeatureOccurrences,
) -> tuple[Features, np.ndarray]:
    """Return one feature row per window, and the row index of each text's first window.

    Features are normalized by window length rather than full text length, matching training texts of that size.
    """
    n_windows = np.maximum((occurrences.n_words - 1) // WINDOW_STEP, 1)
    offsets = sizes_to_offsets(n_windows)
    # A word belongs to the window starting at its step and to the previous window, if they exist.
    step = occurrences.places // WINDOW_STEP
    windows = np.concatenate([step, step - 1])
    rows = np.tile(occurrences.rows, 2)
    columns = np.tile(occurrences.columns, 2)
    in_bounds = (windows >= 0) & (windows < n_windows[rows])
    lengths = np.repeat(np.minimum(occurrences.n_words, 2 * WINDOW_STEP), n_windows)
    return (
        _build_count_features(
            (offsets[rows] + windows)[in_bounds], columns[in_bounds], lengths
        ),
        offsets[:-1],
    )


def extract_text_features(
    texts: pa.Array, columns: np.ndarray | slice = slice(None)
) -> Features:
    """Return log-scaled, length-normalized counts of hashed words and prefixes.

    `texts` must already be normalized. Only the features in `columns` are populated.
    """
    feature_mask = _build_feature_mask(columns)
    parts = []
    for batch in list(slice_text_batch(texts, SLICE_BYTES)) or [slice(0, 0)]:
        features = _build_document_features(
            _find_feature_occurrences(texts[batch], feature_mask)
        )
        parts.append((features.rows + batch.start, features.columns, features.values))
    return Features(*map(np.concatenate, zip(*parts)), len(texts), len(feature_mask))


def predict_max_probabilities(links: tuple[Link, ...], texts: pa.Array) -> np.ndarray:
    """Return the maximum probability over all windows and the full text, per normalized text and category.

    Windows detect a passage regardless of the surrounding text length. Scoring the full text captures features that
    are too far apart to share a window.
    """
    feature_mask = _build_feature_mask(np.concatenate([link.cues for link in links]))
    max_probabilities = np.empty((len(texts), len(links)))
    for batch in slice_text_batch(texts, SLICE_BYTES):
        occurrences = _find_feature_occurrences(texts[batch], feature_mask)
        window_features, window_offsets = _build_window_features(occurrences)
        window_max = np.maximum.reduceat(
            predict_chain_probabilities(links, window_features), window_offsets
        )
        max_probabilities[batch] = np.maximum(
            window_max,
            predict_chain_probabilities(links, _build_document_features(occurrences)),
        )
    return max_probabilities


def _sample_training_texts(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    sample_limits: TrainingSampleLimits,
    n_folds: int,
) -> DataFrame:
    """Sample the labelled texts with the lowest hashes and materialize `hash`, `labels`, `fold` and normalized `text`."""
    label_columns = [f"label_{index}" for index in range(len(categories))]
    binary_labels = labels.select(
        "doc_id",
        *(F.col(identifier(category)).cast("int") > 0 for category in categories),
    )
    hashed_docs = docs.select(
        "doc_id", "text", F.xxhash64("text").alias("hash")
    ).filter(F.col("text").isNotNull())
    candidates = (
        hashed_docs.select("doc_id", "hash", F.octet_length("text").alias("size"))
        .join(
            binary_labels.toDF("doc_id", *label_columns).dropna(
                "all", subset=label_columns
            ),
            "doc_id",
        )
        .groupBy("hash", "size")
        .agg(*(F.max(name) for name in label_columns))
        .orderBy("hash")
        .limit(sample_limits.max_texts)
    )
    labels_by_hash = {}
    remaining_bytes = sample_limits.max_bytes
    for text_hash, size, *text_labels in candidates.collect():
        if size <= remaining_bytes:
            labels_by_hash[text_hash], remaining_bytes = (
                text_labels,
                remaining_bytes - size,
            )
    sampled_labels = F.broadcast(
        create_local_dataframe(
            docs.sparkSession,
            labels_by_hash.items(),
            "hash long, labels array<boolean>",
        )
    )
    fold = F.pmod("hash", F.lit(n_folds)).alias("fold")
    sample_df = hashed_docs.drop("doc_id").join(sampled_labels, "hash").distinct()
    return materialize(
        sample_df.select("hash", "labels", fold, _normalize_text().alias("text")),
        "training-sample",
    )


def _featurize_sample(
    sample_df: DataFrame, columns: np.ndarray | slice = slice(None)
) -> DataFrame:
    """Replace `text` with the `columns` and `values` of its sparse feature vector."""

    @F.arrow_udf("struct<columns: array<int>, values: array<float>>")
    def featurize(texts: pa.Array) -> pa.Array:
        features = extract_text_features(texts, columns)
        sizes = np.bincount(features.rows, minlength=len(texts))
        arrays = [
            build_list_array(features.columns, sizes),
            build_list_array(features.values, sizes),
        ]
        return pa.StructArray.from_arrays(arrays, ["columns", "values"])

    return sample_df.withColumn("cells", featurize("text")).select(
        "hash", "labels", "fold", "cells.*"
    )


def _select_top_features(
    sample_df: DataFrame, n_categories: int, settings: ChainSettings
) -> SelectedFeatures:
    """Select the features most overrepresented in positive texts, ranked by log-likelihood ratio.

    Selection is repeated with each fold held out, so held-out labels do not leak into feature selection.
    """
    category_folds = list(
        product(range(n_categories), (NO_FOLD, *range(settings.n_folds)))
    )
    count_exprs = (
        F.struct(
            F.expr(f"count_if(fold <> {fold} AND labels[{category}]) AS n_for"),
            F.expr(f"count_if(fold <> {fold} AND NOT labels[{category}]) AS n_against"),
        )
        for category, fold in category_folds
    )
    exploded_df = _featurize_sample(sample_df).select(
        "labels", "fold", F.explode_outer("columns").alias("column")
    )
    counts = materialize(
        exploded_df.groupBy("column").agg(F.array(*count_exprs).alias("tallies")),
        "feature-counts",
    )
    counts = counts.select(
        "column", F.posexplode("tallies").alias("use", "tally")
    ).select("column", "use", "tally.*")
    positive_rates = counts.groupBy("use").agg(
        F.expr("(sum(n_for) + 1) / (sum(n_for + n_against) + 2) AS share")
    )
    log_likelihood_ratio = F.expr(
        """n_for * ln(n_for / (share * (n_for + n_against)))
        + n_against * ln(greatest(n_against, 1) / ((1 - share) * (n_for + n_against)))"""
    )
    top_features = (
        counts.join(F.broadcast(positive_rates), "use")
        .filter("column IS NOT NULL AND n_for > share * (n_for + n_against)")
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("use").orderBy(log_likelihood_ratio.desc(), "column")
            ),
        )
        .filter(F.col("rank") <= settings.n_cues)
        .toArrow()
    )
    pair_indices = top_features["use"].to_numpy()
    columns = top_features["column"].to_numpy()
    return {
        pair: np.sort(columns[pair_indices == index])
        for index, pair in enumerate(category_folds)
    }


def _collect_training_examples(
    sample_df: DataFrame, selected_features: SelectedFeatures, n_categories: int
) -> tuple[Features, np.ndarray, np.ndarray]:
    """Collect the sample's selected features, labels and fold assignments to the driver."""
    table = (
        _featurize_sample(sample_df, np.concatenate(list(selected_features.values())))
        .toArrow()
        .sort_by("hash")
    )
    rows = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["columns"]).to_numpy()
    )
    columns, values, labels = (
        pc.list_flatten(table[name]).to_numpy()
        for name in ("columns", "values", "labels")
    )
    features = Features(rows, columns, values, len(table), 1 << FEATURE_BITS)
    return (
        features,
        labels.astype(float).reshape(-1, n_categories),
        table["fold"].to_numpy(),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier chain and its ordered category names."""

    categories: tuple[str, ...]
    links: tuple[Link, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        sample_limits: TrainingSampleLimits = TrainingSampleLimits(),
        settings: ChainSettings = ChainSettings(),
    ) -> "ToxicityModel":
        """Fit the model on `docs` (`doc_id`, `text`) and `labels` (`doc_id` and one 0/1 column per category).

        Rows with a null id or text are dropped, and a null label is treated as unknown for that category only. Texts
        are deduplicated so that none appears in two folds; a text is positive if any of its duplicates is. A category
        with no positive examples, as with an empty input, is never predicted.
        """
        prepare_text_tasks(docs.sparkSession)
        with scratch_tables(docs.sparkSession):
            sample_df = _sample_training_texts(
                docs, labels, categories, sample_limits, settings.n_folds
            )
            selected_features = _select_top_features(
                sample_df, len(categories), settings
            )
            examples = _collect_training_examples(
                sample_df, selected_features, len(categories)
            )
        return cls(tuple(categories), fit_chain(*examples, selected_features, settings))

    def _probabilities(self, docs: DataFrame) -> Column:
        links = self.links

        @F.arrow_udf("array<double>")
        def predict(texts: pa.Array) -> pa.Array:
            probabilities = predict_max_probabilities(links, texts)
            return build_list_array(
                probabilities.ravel(), np.full(len(texts), len(links))
            )

        prepare_text_tasks(docs.sparkSession)
        return predict(_normalize_text())

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `p_<category>` column per category with the maximum probability over `text` and its windows.

        Null or empty text is scored as having no features. Rows are scored independently, so duplicates are preserved
        and empty input gives empty output. Existing columns with these names are overwritten; all others are unchanged.
        """
        probabilities = self._probabilities(docs)
        return docs.withColumns(
            {
                f"p_{name}": probabilities[index]
                for index, name in enumerate(self.categories)
            }
        )

    def drop_toxic(
        self, docs: DataFrame, blocked_categories: Sequence[str], threshold: float = 0.5
    ) -> DataFrame:
        """Filter `docs` to the rows whose probability is below `threshold` for all `blocked_categories`."""
        probabilities = self._probabilities(docs)
        max_probability = F.array_max(
            F.array(
                *(
                    probabilities[self.categories.index(name)]
                    for name in blocked_categories
                )
            )
        )
        return docs.filter(max_probability < threshold)
