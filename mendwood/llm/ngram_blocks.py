"""Encode texts as blocks of symbols, extract their n-gram windows, and route each window to a trie shard."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mendwood.llm.batches import (
    sizes_to_offsets,
    find_sorted_indices,
    run_start_mask,
    mix_hash64,
)
from mendwood.llm.words import tokenize_texts, hash_words

# Start-of-text and end-of-text symbols. `START` also pads windows that extend past the end of a text.
START, END = 0, 1
N_SPECIAL_SYMBOLS = 2
MAX_RANKED_WORDS = 1 << 20
FIRST_HASHED_SYMBOL = N_SPECIAL_SYMBOLS + MAX_RANKED_WORDS

Columns = Sequence[np.ndarray]


def sort_rows(columns: Columns, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the rows and a mask of the sorted rows that differ from their predecessor.

    All values must be less than `bound`.
    """
    keys, n_keys = columns[0].astype(np.int64), bound
    for column in columns[1:]:
        if n_keys * bound >= 1 << 63:
            keys, n_keys = np.unique(keys, return_inverse=True)[1], len(keys)
        keys = keys * bound + column
        n_keys = n_keys * bound
    sort_order = np.argsort(keys)
    return sort_order, run_start_mask(keys[sort_order])


class Block(NamedTuple):
    """A dictionary-encoded batch of texts, each delimited by `START` and `END`.

    `stream` holds indices into `symbols`, which is sorted in ascending order.
    """

    symbols: np.ndarray
    stream: np.ndarray

    def windows(self, order: int) -> list[np.ndarray]:
        """Return the sliding window at each stream position, as columns. Windows never cross text boundaries."""
        columns = [self.stream]
        while len(columns) < order:
            shifted = np.roll(self.stream, -len(columns))
            columns.append(
                shifted
                if len(columns) == 1
                else np.where(columns[-1] == START, START, shifted)
            )
        return columns

    def distinct_windows(
        self, order: int
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return the sorted distinct windows as symbols, their counts, and their positions grouped by window."""
        columns = self.windows(order)
        positions, is_run_start = sort_rows(columns, len(self.symbols))
        run_starts = np.flatnonzero(is_run_start)
        distinct_positions = positions[run_starts]
        return (
            [self.symbols[column[distinct_positions]] for column in columns],
            np.diff(run_starts, append=len(positions)),
            positions,
        )


@dataclass(frozen=True)
class Vocabulary:
    """Maps each word to a symbol: its rank if it is in `ranked`, otherwise its 62-bit hash.

    The vocabulary size is therefore unbounded. Ranks only reduce the storage and transfer cost of frequent words.
    """

    ranked: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    @cached_property
    def _by_hash(self) -> tuple[np.ndarray, np.ndarray]:
        ranks = np.argsort(self.ranked)
        return self.ranked[ranks], ranks

    def block(self, texts: pa.Array) -> Block:
        """Encode texts as a block, lowercasing ASCII letters."""
        words = tokenize_texts(pc.ascii_lower(texts))
        hashes = (hash_words(words.distinct) >> np.uint64(2)).astype(
            np.int64
        ) + FIRST_HASHED_SYMBOL
        vocab_hashes, ranks = self._by_hash
        sort_order = np.argsort(hashes)
        vocab_indices = find_sorted_indices(vocab_hashes, hashes[sort_order])
        hashes[sort_order[vocab_indices >= 0]] = (
            N_SPECIAL_SYMBOLS + ranks[vocab_indices[vocab_indices >= 0]]
        )
        symbols, symbol_indices = np.unique(
            np.append([START, END], hashes), return_inverse=True
        )
        text_offsets = sizes_to_offsets(words.n_words + N_SPECIAL_SYMBOLS)
        stream = np.full(text_offsets[-1], N_SPECIAL_SYMBOLS, np.int32)
        stream[text_offsets[:-1]], stream[text_offsets[1:] - 1] = START, END
        stream[stream == N_SPECIAL_SYMBOLS] = symbol_indices[N_SPECIAL_SYMBOLS:].astype(
            np.int32
        )[words.indices]
        return Block(symbols, stream)


def extend_context_keys(keys: np.ndarray | int, symbols: np.ndarray) -> np.ndarray:
    """Return the hash keys of the contexts extended by one symbol. The empty context has key 0."""
    return mix_hash64((keys + symbols + 1).view(np.uint64)).view(np.int64)


@dataclass(frozen=True)
class ShardRouter:
    """Routes each window to a shard by its shortest prefix that is not a hot context.

    All n-grams that extend a non-hot context are colocated in one shard, while those that extend a hot context are
    spread across many. No single shard has a hot context's total count or number of distinct successors, so these are
    stored here, sorted by key.
    """

    n_shards: int
    hot_keys: np.ndarray
    hot_counts: np.ndarray
    hot_successors: np.ndarray

    def hot_beginnings(
        self, windows: Columns
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each context length, yield the rows with a hot prefix and that prefix's index in the `hot_*` arrays."""
        rows, keys = np.arange(len(windows[0])), 0
        for column in windows[:-1]:
            hot_indices = find_sorted_indices(
                self.hot_keys, extend_context_keys(keys, column[rows])
            )
            rows = rows[hot_indices >= 0]
            hot_indices = hot_indices[hot_indices >= 0]
            keys = self.hot_keys[hot_indices]
            yield rows, hot_indices

    def deal(self, windows: Columns) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Partition windows by shard. Return the stable sort order, the sorted shard ids and their window counts."""
        keys = extend_context_keys(0, windows[0])
        for (rows, hot_indices), column in zip(
            self.hot_beginnings(windows), windows[1:]
        ):
            keys[rows] = extend_context_keys(self.hot_keys[hot_indices], column[rows])
        shards = (keys % self.n_shards).astype(np.min_scalar_type(self.n_shards))
        sort_order = np.argsort(shards, kind="stable")
        run_starts = np.flatnonzero(run_start_mask(shards[sort_order]))
        return (
            sort_order,
            shards[sort_order[run_starts]].astype(np.int64),
            np.diff(run_starts, append=len(sort_order)),
        )
