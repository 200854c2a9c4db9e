"""One shard of an n-gram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

Level k holds the sorted n-grams of length k. `pointers` holds the offset of each context's first successor. The last
word of each n-gram is encoded relative to its context by adding the last value before that context's range, so the
whole level is one increasing sequence. Looking up a word in a context is then a successor search for that sum.

Each n-gram stores its discounted probability and its backoff weight, quantised to one byte each.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from mendwood.llm import elias_fano
from mendwood.llm.batches import sizes_to_offsets, find_sorted_indices, run_start_mask
from mendwood.llm.elias_fano import EliasFano
from mendwood.llm.ngram_blocks import (
    FIRST_HASHED_SYMBOL,
    START,
    Columns,
    ShardRouter,
    sort_rows,
)
from mendwood.sources.arrow_files import memory_map_batch, save_batch

# Codes represent probabilities from 1 down to 10^-16, with the finest resolution near 1. The last code represents 0.
CERTAIN, IMPOSSIBLE = 0, 255
_STEP = 4 / (IMPOSSIBLE - 1)
CODEBOOK = np.append(10 ** -((_STEP * np.arange(IMPOSSIBLE)) ** 2), 0)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Map each positive probability to its nearest code."""
    return np.minimum(
        np.rint(np.sqrt(np.abs(np.log10(probabilities))) / _STEP), IMPOSSIBLE - 1
    ).astype(np.uint8)


def quantise_ngram_probabilities(
    counts: np.ndarray, context_counts: np.ndarray, discount: float
) -> np.ndarray:
    """Quantise the discounted probability of each n-gram, excluding any backoff contribution."""
    return quantise((counts - discount) / context_counts)


def quantise_backoff_weights(
    counts: np.ndarray, n_successors: np.ndarray, discount: float
) -> np.ndarray:
    """Quantise each context's backoff weight: the mass removed by discounting, or 1 if it has no successors."""
    return quantise(np.where(n_successors > 0, discount * n_successors / counts, 1))


class TrieLevel(NamedTuple):
    """All n-grams of one length. `words` has a leading 0. The first level uses `counts` instead of `probabilities`."""

    pointers: EliasFano
    words: EliasFano
    probabilities: np.ndarray
    backoffs: np.ndarray

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the index of each (context, word) pair in this level, or -1 if it is missing."""
        successors, is_equal = self.words.successor(
            self.words[self.pointers[contexts]] + words + 1
        )
        return np.where(
            is_equal & (successors <= self.pointers[contexts + 1]), successors - 1, -1
        )


def _to_local_word_ids(symbols: np.ndarray, unranked: np.ndarray) -> np.ndarray:
    """Map symbols to compact shard-local IDs. Hashes are numbered by their index in `unranked`, or -1 if missing."""
    word_ids = symbols.astype(np.int32)
    hashed_indices = np.flatnonzero(symbols >= FIRST_HASHED_SYMBOL)
    unranked_indices = find_sorted_indices(unranked, symbols[hashed_indices])
    word_ids[hashed_indices] = np.where(
        unranked_indices >= 0, FIRST_HASHED_SYMBOL + unranked_indices, -1
    )
    return word_ids


def _encode_context_relative(words: np.ndarray, pointers: np.ndarray) -> np.ndarray:
    """Encode word IDs, sorted within each context, as one strictly increasing sequence with a leading 0."""
    deltas = np.diff(words, prepend=0)
    context_starts = pointers[pointers < len(words)]
    deltas[context_starts] = words[context_starts] + 1
    return sizes_to_offsets(deltas)


class _PendingLevel(NamedTuple):
    """A level under construction: each n-gram's first row in the sorted windows, count and hot context index."""

    rows: np.ndarray
    counts: np.ndarray
    hot_places: np.ndarray


class Trie:
    """A model shard backed by views of its named buffers."""

    def __init__(self, buffers: dict):
        self._buffers = buffers
        self._unranked = np.frombuffer(buffers["unranked"], "<i8")
        self._counts = EliasFano(buffers["counts"])
        self.levels = []
        while f"words_{(k := len(self.levels))}" in buffers:
            sequences = (
                EliasFano(buffers[f"{name}_{k}"]) for name in ("pointers", "words")
            )
            codes = (
                np.frombuffer(buffers.get(f"{name}_{k}", b""), np.uint8)
                for name in ("probabilities", "backoffs")
            )
            self.levels.append(TrieLevel(*sequences, *codes))

    @classmethod
    def build(
        cls, windows: Columns, counts: np.ndarray, router: ShardRouter, discount: float
    ) -> tuple["Trie", np.ndarray]:
        """Build a trie from window counts. Also return each hot context's count of successors unique to this shard."""
        unranked = np.unique(
            np.concatenate(
                [column[column >= FIRST_HASHED_SYMBOL] for column in windows]
            )
        )
        columns = [_to_local_word_ids(column, unranked) for column in windows]
        order, _ = sort_rows(columns, FIRST_HASHED_SYMBOL + len(unranked))
        cumulative_counts = sizes_to_offsets(counts[order])
        buffers = {"unranked": unranked.astype("<i8")}
        hot_successors = np.zeros(len(router.hot_keys), np.int64)
        hot_indices = np.full((len(columns), len(order)), -1, np.int32)
        for k, (rows, indices) in enumerate(router.hot_beginnings(windows)):
            hot_indices[k, rows] = indices
        is_new_prefix = np.zeros(len(order), bool)
        contexts = None
        for k, column in enumerate(columns):
            is_new_prefix |= run_start_mask(words := column[order])
            rows = np.flatnonzero(is_new_prefix)
            is_ngram = (words[rows] != START) | (k == 0)
            totals = np.diff(cumulative_counts[rows], append=cumulative_counts[-1])[
                is_ngram
            ]
            rows = rows[is_ngram]
            ngrams = _PendingLevel(rows, totals, hot_indices[k, order[rows]])
            is_hot = ngrams.hot_places >= 0
            totals[is_hot] = router.hot_counts[ngrams.hot_places[is_hot]]
            pointers = np.append(
                np.searchsorted(rows, contexts.rows) if contexts else 0, len(rows)
            )
            buffers[f"pointers_{k}"] = elias_fano.encode(pointers)
            buffers[f"words_{k}"] = elias_fano.encode(
                _encode_context_relative(words[rows], pointers)
            )
            if contexts:
                n_successors = np.diff(pointers)
                is_hot_context = contexts.hot_places >= 0
                buffers[f"backoffs_{k - 1}"] = quantise_backoff_weights(
                    contexts.counts, n_successors, discount
                )
                context_counts = contexts.counts.repeat(n_successors)
                buffers[f"probabilities_{k}"] = quantise_ngram_probabilities(
                    totals, context_counts, discount
                )
                hot_successors[contexts.hot_places[is_hot_context]] = np.diff(
                    sizes_to_offsets(~is_hot)[pointers]
                )[is_hot_context]
            else:
                buffers["counts"] = elias_fano.encode(sizes_to_offsets(totals))
            contexts = ngrams
        return cls(buffers), hot_successors

    def save(self, uri: str) -> None:
        save_batch(
            pa.record_batch(
                {name: [bytes(buffer)] for name, buffer in self._buffers.items()}
            ),
            uri,
        )

    @classmethod
    def open(cls, uri: str) -> "Trie":
        """Memory-map a saved trie."""
        batch = memory_map_batch(uri)
        return cls({name: batch[name][0].as_buffer() for name in batch.schema.names})

    def look_up(self, windows: Columns) -> list[np.ndarray]:
        """Return the count of each window's first symbol, followed by two codes for each longer prefix.

        The codes are the context's backoff weight and the n-gram's discounted probability. An unknown context has a
        backoff weight of 1, and an unknown n-gram has a discounted probability of 0.
        """
        n_windows = len(windows[0])
        results = []
        nodes = np.zeros(n_windows, np.int64)
        is_new_prefix = np.zeros(n_windows, bool)
        for level, column in zip(self.levels, windows, strict=True):
            is_new_prefix |= run_start_mask(column)
            rows = np.flatnonzero(is_new_prefix)
            contexts = nodes[rows]
            words = _to_local_word_ids(column[rows], self._unranked)
            matches = np.full(len(rows), -1)
            query_indices = np.flatnonzero((contexts >= 0) & (words >= 0))
            matches[query_indices] = level.find(
                contexts[query_indices], words[query_indices]
            )
            run_lengths = np.diff(rows, append=n_windows)
            nodes = np.repeat(matches, run_lengths)
            if not results:
                counts = np.zeros(len(rows), np.int64)
                matched_nodes = matches[matches >= 0]
                counts[matches >= 0] = (
                    self._counts[matched_nodes + 1] - self._counts[matched_nodes]
                )
                results.append(np.repeat(counts, run_lengths))
            else:
                results.append(_lookup_codes(level.probabilities, nodes, IMPOSSIBLE))
            if level is not self.levels[-1]:
                results.append(_lookup_codes(level.backoffs, nodes, CERTAIN))
        return results


def _lookup_codes(codes: np.ndarray, nodes: np.ndarray, default: int) -> np.ndarray:
    node_codes = np.full(len(nodes), default, np.uint8)
    node_codes[nodes >= 0] = codes[nodes[nodes >= 0]]
    return node_codes
