"""Order MinHash (Marçais et al., 2019) over a text's k-mers (sequences of k consecutive words).

Each k-mer is labelled with its occurrence number, so repeats are counted. A sketch holds the few labelled k-mers with
the lowest hashes, in text order. Two texts share a sketch only if those k-mers appear in the same order, so it tracks
edit similarity, whereas plain MinHash only measures set similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mendwood.llm.alignment import banded_edit_distance
from mendwood.llm.batches import sizes_to_offsets, run_start_mask, mix_hash64
from mendwood.llm.words import tokenize_texts, hash_words

POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class SimilaritySettings:
    """Two texts are near-duplicates if their k-mer sequences have an edit similarity of at least `threshold`.

    Edit similarity is 1 - edits / k-mer count of the longer text, ignoring case and whitespace. Each text has
    `n_sketches` sketches of `sketch_size` k-mers. With the defaults, a pair exactly at the threshold has a 2 in 10,000
    chance of sharing no sketch.
    """

    kmer_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 3
    n_sketches: int = 24
    seed: int = 0

    def max_edits(self, n_kmers: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed when the longer text has `n_kmers` k-mers."""
        return ((1 - self.threshold) * n_kmers + 1e-6).astype(np.int64)


class Kmers(NamedTuple):
    """Concatenated k-mer hashes for a batch of texts, both `plain` and `labelled` with their occurrence number."""

    plain: np.ndarray
    labelled: np.ndarray
    borders: np.ndarray

    def of_text(self, text_index: int) -> slice:
        return slice(self.borders[text_index], self.borders[text_index + 1])


def _count_prior_occurrences(keys: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each key."""
    order = np.argsort(keys)
    is_first = run_start_mask(keys[order])
    repeat_indices = order[~(is_first & np.append(is_first[1:], True))]
    repeat_indices = repeat_indices[np.lexsort((repeat_indices, keys[repeat_indices]))]
    positions = np.arange(len(repeat_indices))
    prior_counts = np.zeros(len(keys), np.uint64)
    prior_counts[repeat_indices] = positions - np.maximum.accumulate(
        positions * run_start_mask(keys[repeat_indices])
    )
    return prior_counts


def extract_kmers(texts: pa.Array, kmer_words: int) -> Kmers:
    """Extract the k-mers of one or more texts. A text shorter than `kmer_words`, even if empty, yields one k-mer."""
    words = tokenize_texts(texts)
    text_ids = np.arange(len(texts))
    n_kmers = np.maximum(words.n_words - kmer_words + 1, 1)
    padded_offsets = sizes_to_offsets(n_kmers + kmer_words - 1)
    word_offsets = sizes_to_offsets(words.n_words)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    positions = np.arange(len(words.indices)) + np.repeat(
        (padded_offsets - word_offsets)[:-1], words.n_words
    )
    padded[positions] = hash_words(pc.utf8_lower(words.distinct))[words.indices]
    factors = mix_hash64(np.arange(1, kmer_words + 1, dtype=np.uint64)) | np.uint64(1)
    windows = sum(
        padded[k : len(padded) - kmer_words + 1 + k] * factor
        for k, factor in enumerate(factors)
    )
    kmer_text_ids = np.repeat(text_ids, n_kmers)
    kmer_hashes = windows[
        np.arange(len(kmer_text_ids)) + (kmer_words - 1) * kmer_text_ids
    ]
    occurrences = _count_prior_occurrences(
        kmer_hashes + mix_hash64(text_ids.astype(np.uint64))[kmer_text_ids]
    )
    return Kmers(
        kmer_hashes, mix_hash64(kmer_hashes + occurrences), sizes_to_offsets(n_kmers)
    )


def compute_sketches(kmers: Kmers, settings: SimilaritySettings) -> np.ndarray:
    """Return the sketch hashes, one row per text."""
    positions = np.arange(len(kmers.plain), dtype=np.uint64)
    factors = np.random.default_rng(settings.seed).integers(
        1 << 64, size=settings.n_sketches, dtype=np.uint64
    )
    min_positions = np.empty(
        (settings.sketch_size, len(kmers.borders) - 1, settings.n_sketches), np.int64
    )
    for sketch_index, factor in enumerate(factors | np.uint64(1)):
        rank_keys = kmers.labelled * factor
        rank_keys &= ~POSITION_MASK
        rank_keys |= positions
        for selected in min_positions[:, :, sketch_index]:
            selected[:] = (
                np.minimum.reduceat(rank_keys, kmers.borders[:-1]) & POSITION_MASK
            )
            rank_keys[selected] |= ~POSITION_MASK
    sketches = factors
    for selected in np.sort(min_positions, axis=0):
        sketches = mix_hash64(sketches + kmers.plain[selected])
    return sketches.view(np.int64)


def find_spanning_edges(
    kmers: Kmers, components: np.ndarray, settings: SimilaritySettings
) -> Iterator[tuple[int, int]]:
    """Yield just enough pairs to span the near-duplicate graph, given the connected `components` known so far.

    Skips pairs that are already in the same component or share too few k-mers to pass the edit distance check.
    """
    components = components.copy()
    sizes = np.diff(kmers.borders)
    max_edits = settings.max_edits(sizes)
    _, kmer_ids, counts = np.unique(
        kmers.labelled, return_inverse=True, return_counts=True
    )
    min_overlap = sizes - max_edits
    for text_id in np.flatnonzero(
        np.add.reduceat((counts > 1)[kmer_ids], kmers.borders[:-1]) >= min_overlap
    ).tolist():
        candidates = np.arange(text_id + 1, len(sizes))
        if (components[candidates] == components[text_id]).all():
            break
        is_in_text = np.zeros(len(counts), bool)
        is_in_text[kmer_ids[kmers.of_text(text_id)]] = True
        overlap = np.add.reduceat(is_in_text[kmer_ids], kmers.borders[candidates])
        text_kmers = kmers.plain[kmers.of_text(text_id)].tolist()
        for other_id in candidates[
            overlap >= np.maximum(min_overlap[candidates], min_overlap[text_id])
        ].tolist():
            if components[other_id] != components[text_id]:
                max_distance = int(max(max_edits[text_id], max_edits[other_id]))
                if (
                    banded_edit_distance(
                        text_kmers,
                        kmers.plain[kmers.of_text(other_id)].tolist(),
                        max_distance,
                    )
                    is not None
                ):
                    components[components == components[other_id]] = components[text_id]
                    yield text_id, other_id
