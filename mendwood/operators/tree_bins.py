"""Discretize feature vectors into bins. Storage is sparse, so a row's size depends only on its nonzero bins."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendwood.local import collect_at_most
from mendwood.operators import tree_draws
from mendwood.operators.features import FEATURES, LABEL_INDEX

MIN_BIN_SAMPLE_ROWS = 10_000
# An unpacked block holds one bin per row and slot, and should still fit in the CPU cache.
BLOCK_CELLS = 1 << 22
MAX_BLOCK_ROWS = 2048

_BLOCKS_SCHEMA = """slots binary, lengths binary, rows binary, bins binary, labels binary, weights binary,
             class_counts array<bigint>"""


@dataclass(frozen=True)
class Bins:
    """Bin definitions for each slot of the feature vector.

    Attributes:
        max_bins: the maximum number of bins for a numeric slot.
        borders: per slot, the ascending upper edges of all bins but the last. Empty for categorical slots.
        n_categories: the cardinality of each categorical slot. Each category index is its own bin.
        n_classes: the number of classes, at least two.
    """

    max_bins: int
    borders: Sequence[Sequence[float]]
    n_categories: Mapping[int, int]
    n_classes: int

    @classmethod
    def fit(
        cls,
        examples_df: DataFrame,
        n_rows: int,
        n_slots: int,
        n_categories: Mapping[int, int],
        n_classes: int,
        max_bins: int,
        seed: int,
    ) -> Bins:
        """Fit equal-frequency bins for each numeric slot, sampling about `max_bins` squared rows as MLlib does."""
        max_bins = min(max([max_bins, *n_categories.values()]), n_rows)
        fraction = min(max(max_bins**2, MIN_BIN_SAMPLE_ROWS) / n_rows, 1.0)

        def compute_edges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                edges = [
                    _compute_bin_edges(histogram.values, fraction * n_rows, max_bins)
                    for histogram in batch["tally"]
                ]
                yield pa.record_batch(
                    {
                        "slot": batch["slot"],
                        "borders": pa.array(edges, pa.list_(pa.float64())),
                    }
                )

        numeric_df = _sample_entries(examples_df, fraction, seed).filter(
            ~F.col("slot").isin(list(n_categories))
        )
        counts_df = numeric_df.filter("value <> 0").groupBy("slot", "value").count()
        histograms_df = counts_df.groupBy("slot").agg(
            F.expr("collect_list(struct(value, count)) AS tally")
        )
        edges_by_slot = dict(
            collect_at_most(
                histograms_df.mapInArrow(
                    compute_edges, "slot bigint, borders array<double>"
                ),
                n_slots,
                "slots",
            )
        )
        return cls(
            max_bins,
            [edges_by_slot.get(slot, []) for slot in range(n_slots)],
            n_categories,
            n_classes,
        )

    @property
    def n_slots(self) -> int:
        return len(self.borders)

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(self.max_bins)

    def n_subsets(self, slot: int) -> int:
        """Return the number of subset splits of an unordered categorical slot, or 0 if it is treated as ordered."""
        cardinality = self.n_categories[slot]
        is_low_cardinality = (
            cardinality <= math.log(self.max_bins // 2 + 1) / math.log(2) + 1
        )
        return (
            2 ** (cardinality - 1) - 1
            if is_low_cardinality and self.n_classes > 2
            else 0
        )

    def sizes(self) -> np.ndarray:
        """Estimate the size of each slot's split statistics, in rows of class counts."""
        sizes = np.array([len(edges) + 1 for edges in self.borders])
        for slot, cardinality in self.n_categories.items():
            sizes[slot] = self.n_subsets(slot) or (
                cardinality if cardinality > 1 else self.max_bins
            )
        return sizes

    @cached_property
    def _upper_ends(self) -> tuple[np.ndarray, np.ndarray]:
        """The upper edges of all bins concatenated by slot, and each slot's start offset plus a final end offset."""
        edges = [
            [*(range(self.n_categories.get(slot, 0)) or slot_edges), np.inf]
            for slot, slot_edges in enumerate(self.borders)
        ]
        return np.concatenate(edges), np.cumsum([0, *map(len, edges)])

    def of(self, slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Map each value to the first bin in its slot with upper edge >= value, using a vectorized binary search."""
        edges, offsets = self._upper_ends
        first_idx = offsets.take(slots)
        last_idx = offsets.take(slots + 1) - 1
        lower_idx = first_idx - 1
        for power in reversed(
            range(int((last_idx - first_idx).max(initial=0)).bit_length())
        ):
            lower_idx += (
                edges.take(np.minimum(lower_idx + 2**power, last_idx)) < values
            ) * 2**power
        return (lower_idx + 1 - first_idx).astype(self.dtype)

    @cached_property
    def _signed_slots(self) -> np.ndarray:
        """The slots in which the value zero maps to a nonzero bin."""
        return np.flatnonzero(self.of(np.arange(self.n_slots), np.zeros(self.n_slots)))

    def _by_slot(self, vectors: pa.RecordBatch) -> dict[str, np.ndarray]:
        """Encode a block as sparse `slots`, `lengths`, `rows` and `bins` arrays, grouped by slot."""
        rows, slots, values = _to_coo_entries(vectors)
        if len(signed_slots := self._signed_slots):
            is_implicit_zero = np.ones((len(vectors), len(signed_slots)), bool)
            is_signed = np.isin(slots, signed_slots)
            is_implicit_zero[
                rows[is_signed], np.searchsorted(signed_slots, slots[is_signed])
            ] = False
            zero_rows, zero_cols = np.nonzero(is_implicit_zero)
            rows = np.append(rows, zero_rows)
            slots = np.append(slots, signed_slots[zero_cols])
            values = np.pad(values, (0, len(zero_cols)))
        bins = self.of(slots, values)
        slots = slots.astype(np.min_scalar_type(self.n_slots))
        nonzero_idx = np.flatnonzero(bins != 0)
        nonzero_idx = nonzero_idx.take(
            np.argsort(slots.take(nonzero_idx), kind="stable")
        )
        lengths = np.bincount(slots.take(nonzero_idx))
        active_slots = np.flatnonzero(lengths).astype(np.int32)
        lengths = lengths.take(active_slots).astype(np.uint16)
        rows = rows.take(nonzero_idx).astype(np.uint16)
        return {
            "slots": active_slots,
            "lengths": lengths,
            "rows": rows,
            "bins": bins.take(nonzero_idx),
        }

    def blocks(
        self, examples_df: DataFrame, n_trees: int, bootstrap_seed: int | None
    ) -> DataFrame:
        """Bin all rows and pack them into blocks of serialized arrays.

        Nonzero `bins` and their `rows` are grouped by slot; `slots` and `lengths` give each group's slot and size.
        `weights` holds how often each row occurs in each tree's sample, which is once if there is no seed.
        `class_counts` sums the weights by class and tree.
        """
        block_rows = min(max(BLOCK_CELLS // self.n_slots, 1), MAX_BLOCK_ROWS)

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            sample_counts = (
                repeat(1)
                if bootstrap_seed is None
                else tree_draws.bootstrap_counts(bootstrap_seed, partition_id)
            )
            for batch in batches:
                for start in range(0, len(batch), block_rows):
                    block = batch.slice(start, block_rows)
                    labels = block[LABEL_INDEX].to_numpy().astype(np.int32)
                    weights = tree_draws.take(
                        sample_counts, len(block) * n_trees, np.uint8
                    )
                    class_tree_idx = (
                        labels[:, None] * n_trees + np.arange(n_trees)
                    ).ravel()
                    arrays = self._by_slot(block) | {
                        "labels": labels,
                        "weights": weights,
                    }
                    columns = {
                        name: [array.tobytes()] for name, array in arrays.items()
                    }
                    yield pa.record_batch(
                        columns
                        | {
                            "class_counts": [
                                np.bincount(class_tree_idx, weights).astype(np.int64)
                            ]
                        }
                    )

        return _unpack_vectors(examples_df).mapInArrow(pack_blocks, _BLOCKS_SCHEMA)


def _unpack_vectors(examples_df: DataFrame) -> DataFrame:
    vector = F.unwrap_udt(FEATURES)
    return examples_df.select(
        LABEL_INDEX, vector["indices"].alias("slots"), vector["values"].alias("values")
    )


def _sample_entries(examples_df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample a `fraction` of rows and explode their stored entries to `slot` and `value`. Vectors stay in the JVM."""

    @F.arrow_udf("boolean")
    def is_sampled(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sample_mask = tree_draws.row_sample_mask(
            seed, TaskContext.get().partitionId(), fraction
        )
        for batch in batches:
            yield pa.array(tree_draws.take(sample_mask, len(batch), bool))

    # Sampling depends on row order, so mark the UDF nondeterministic to stop Spark pushing other filters past it.
    sampled_df = _unpack_vectors(
        examples_df.filter(is_sampled.asNondeterministic()(LABEL_INDEX))
    )
    entries_df = sampled_df.selectExpr("slots", "posexplode(values) AS (place, value)")
    return entries_df.selectExpr(
        "CAST(coalesce(slots[place], place) AS BIGINT) AS slot", "value"
    )


def _to_coo_entries(
    vectors: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stored entries as COO (row, slot, value) arrays. Dense vectors have null `slots`."""
    lengths = vectors["values"].value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(vectors)), lengths)
    slots = np.arange(len(rows)) - (np.cumsum(lengths) - lengths)[rows]
    slots[vectors["slots"].is_valid().to_numpy(zero_copy_only=False)[rows]] = (
        vectors["slots"].flatten().to_numpy()
    )
    return rows, slots, vectors["values"].flatten().to_numpy()


def _compute_bin_edges(
    histogram: pa.StructArray, n_sampled: float, max_bins: int
) -> list[float]:
    """Compute bin edges as midpoints of adjacent values. `histogram` omits zeros, so infer them from `n_sampled`."""
    counts = dict(
        zip(
            histogram.field("value").to_numpy().tolist(),
            histogram.field("count").to_numpy().tolist(),
        )
    )
    n_nonzero = sum(counts.values())
    if n_sampled - n_nonzero > np.finfo(float).eps * n_nonzero * 100:
        counts[0.0] = n_sampled - n_nonzero
    values = sorted(counts)
    stride = n_sampled / max_bins
    edges = []
    cumulative_count = counts[values[0]]
    target = stride
    for lower, upper in zip(values, values[1:]):
        if len(values) <= max_bins or abs(cumulative_count - target) < abs(
            cumulative_count + counts[upper] - target
        ):
            edges.append((lower + upper) / 2)
            target += stride
        cumulative_count += counts[upper]
    return edges
