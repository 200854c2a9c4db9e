"""Find the best splits for many nodes in one job: tasks build class histograms, and a shuffle sums them by node."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from mendwood.operators.tree_bins import Bins

COUNTS_PER_GROUP = 1 << 19
# Sized so that the row and node bitsets of a batch fit in the CPU cache.
VISITS_PER_BATCH = 384
# A node is busy once this many rows of a block reach it: scanning its slots is then faster than per-row lookups.
BUSY_VISITS = 128

# For each matched bin: the index of its visit (a row-node pair) and its histogram row.
type Hits = tuple[np.ndarray, np.ndarray]

_SPLITS_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "slot": pa.int64(),
        "last_left_bin": pa.int64(),
        "right_categories": pa.binary(),
        "gain": pa.float64(),
        "left_counts": pa.list_(pa.int64()),
    }
)


class RoutingTable(NamedTuple):
    """A transition table for the paths from the roots to the open nodes. Rows that leave them end in sink state 0.

    A row's next state is `left`, plus 1 if `sides` is set at `first_side` plus the row's bin for `slot`.
    `open_node` maps the final state to an open node, or to -1 if there is none. `trunks` holds the majority paths:
    by step and tree, the states reached from the root by always taking the child with more rows.
    """

    trunks: np.ndarray
    slot: np.ndarray
    left: np.ndarray
    first_side: np.ndarray
    sides: np.ndarray
    open_node: np.ndarray

    def steps_on_trunks(self, bin_matrix: np.ndarray, max_bins: int) -> np.ndarray:
        """Count the steps taken along the majority path, by tree and row. `bin_matrix` is indexed by slot and row."""
        n_steps = np.zeros((self.trunks.shape[1], bin_matrix.shape[1]), np.uint8)
        on_path = np.ones(n_steps.shape, bool)
        for states, next_states in pairwise(self.trunks):
            bin_values = bin_matrix[self.slot[states]]
            mask_offsets = self.first_side[states]
            # Numeric splits share the first segment of `sides`, which switches to 1 after index `max_bins`.
            goes_right = (
                bin_values
                > (max_bins - mask_offsets).clip(0).astype(bin_matrix.dtype)[:, None]
            )
            is_categorical = mask_offsets > max_bins
            goes_right[is_categorical] = self.sides.take(
                mask_offsets[is_categorical, None] + bin_values[is_categorical]
            )
            on_path &= (
                goes_right.view(np.uint8)
                == (next_states - self.left[states]).astype(np.uint8)[:, None]
            )
            n_steps += on_path.view(np.uint8)
        return n_steps

    def follow(
        self, bin_matrix: np.ndarray, max_bins: int, visits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `visits` (flat tree-by-row indexes) that reach an open node, and the nodes they reach.

        Splits on rare terms divert few rows, so most steps are on the majority paths and are vectorized over all rows.
        """
        n_steps = self.steps_on_trunks(bin_matrix, max_bins).take(visits)
        order = np.argsort(n_steps, kind="stable")
        visits = visits.take(order)
        n_steps = n_steps.take(order).astype(np.intp)
        tree_ids = visits // bin_matrix.shape[1]
        rows = visits - tree_ids * bin_matrix.shape[1]
        exit_states = np.vstack(
            [2 * self.left[self.trunks[:-1]] + 1 - self.trunks[1:], self.trunks[-1]]
        )
        states = exit_states.take(n_steps * exit_states.shape[1] + tree_ids)
        for n_diverged in np.searchsorted(n_steps, range(1, len(exit_states) - 1)):
            active_states = states[:n_diverged]
            bin_values = bin_matrix.take(
                self.slot.take(active_states) * bin_matrix.shape[1] + rows[:n_diverged]
            )
            np.add(
                self.left.take(active_states),
                self.sides.take(self.first_side.take(active_states) + bin_values),
                out=active_states,
            )
        nodes = self.open_node.take(states)
        matched_idx = np.flatnonzero(nodes >= 0)
        return visits.take(matched_idx), nodes.take(matched_idx)


class SplitSearch(NamedTuple):
    """The inputs for one pass: the candidate slots (`tried`) and class counts of each open node."""

    bins: Bins
    tried: np.ndarray
    class_counts: np.ndarray
    min_rows: int

    def widths(self) -> np.ndarray:
        """Return the number of histogram rows per node and candidate slot. The histogram has one column per class."""
        sizes = self.bins.sizes()
        for slot, n_values in self.bins.n_categories.items():
            sizes[slot] = max(sizes[slot], n_values)
        return sizes[self.tried]


def gini(counts: np.ndarray) -> np.ndarray:
    """Compute the Gini impurity of class counts along the last axis, or 0 where all counts are zero."""
    totals = counts.sum(axis=-1)
    impurity = (totals > 0).astype(float)
    for class_count in np.moveaxis(counts, -1, 0):
        impurity -= np.square(class_count / np.maximum(totals, 1))
    return impurity


def best_splits(
    blocks: DataFrame, routes: RoutingTable, search: SplitSearch
) -> pa.Table:
    """Return the best split for each open node, sorted by `node`.

    A node is omitted if no split reduces its impurity while leaving at least `min_rows` on each side.
    """
    sc = blocks.sparkSession.sparkContext
    n_classes = search.bins.n_classes
    node_offsets = np.append(0, np.cumsum(search.widths().sum(axis=1))) * n_classes
    group_starts = np.append(
        np.unique(node_offsets[:-1] // COUNTS_PER_GROUP, return_index=True)[1],
        len(search.tried),
    )
    group_offsets = node_offsets[group_starts]
    broadcast = sc.broadcast((routes, search))

    def build_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        histogram = _build_histogram(batches, *broadcast.value)
        for group, counts in enumerate(np.split(histogram, group_offsets[1:-1])):
            indexes = np.flatnonzero(counts != 0).astype(np.uint32)
            yield pa.record_batch(
                {
                    "group": [group],
                    "places": [indexes.tobytes()],
                    "counts": [counts[indexes].tobytes()],
                }
            )

    def choose_group_splits(partials: pa.Table) -> pa.Table:
        group = partials["group"][0].as_py()
        full_search = broadcast.value[1]
        histogram = np.zeros(group_offsets[group + 1] - group_offsets[group], np.int64)
        for indexes, counts in zip(partials["places"], partials["counts"]):
            histogram[_unpack_array(indexes, np.uint32)] += _unpack_array(
                counts, np.int32
            )
        nodes = slice(group_starts[group], group_starts[group + 1])
        group_search = full_search._replace(
            tried=full_search.tried[nodes], class_counts=full_search.class_counts[nodes]
        )
        return _choose_best_splits(
            histogram.reshape(-1, n_classes), group_search, nodes.start
        )

    try:
        partials_df = blocks.drop("class_counts").mapInArrow(
            build_partial_histograms, "group bigint, places binary, counts binary"
        )
        grouped = partials_df.repartition(
            min(len(group_starts) - 1, sc.defaultParallelism), "group"
        ).groupBy("group")
        return (
            grouped.applyInArrow(choose_group_splits, from_arrow_schema(_SPLITS_SCHEMA))
            .toArrow()
            .sort_by("node")
        )
    finally:
        broadcast.destroy()


def _unpack_array(packed: pa.BinaryScalar, dtype: type | np.dtype) -> np.ndarray:
    return np.frombuffer(packed.as_py(), dtype)


def _build_bitsets(
    set_ids: np.ndarray,
    members: np.ndarray,
    lengths: np.ndarray,
    n_sets: int,
    n_words: int,
) -> np.ndarray:
    """Build `n_sets` bitsets of 64-bit words. Bit `members[i]` is set for the next `lengths[i]` entries of `set_ids`."""
    bitsets = np.zeros(n_sets * n_words, np.uint64)
    bits = 1 << (members & 63).astype(np.uint64)
    word_idx = np.multiply(set_ids, n_words, dtype=np.int32) + np.repeat(
        members >> 6, lengths
    )
    np.add.at(bitsets, word_idx.astype(np.intp), np.repeat(bits, lengths))
    return bitsets.reshape(n_sets, n_words)


class _Block(NamedTuple):
    """An unpacked block: the dense slot-by-row bin matrix (`grid`) and its nonzero entries in `Bins.blocks` format."""

    grid: np.ndarray
    slots: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray
    bins: np.ndarray


class _CandidateSlotIndex:
    """An index for finding each row's nonzero bins among the candidate slots of its node.

    A row is nonzero in few of those slots. Unless the vectors are very long, intersecting two bitsets is faster
    than checking every slot. Most rows are concentrated in a few busy nodes, whose slots are scanned in full instead.
    """

    def __init__(self, search: SplitSearch) -> None:
        widths = search.widths()
        order = np.argsort(search.tried, axis=1)
        self.tried = np.take_along_axis(search.tried, order, axis=1).astype(np.intp)
        self.starts = np.take_along_axis(
            np.cumsum(widths).reshape(widths.shape) - widths, order, axis=1
        )
        (n_nodes, n_candidates), n_words = widths.shape, -(-search.bins.n_slots // 64)
        self.sets = self.n_before = None
        if n_words <= n_candidates:
            node_ids = np.repeat(np.arange(n_nodes), n_candidates)
            self.sets = _build_bitsets(
                node_ids, self.tried.ravel(), np.ones_like(node_ids), n_nodes, n_words
            )
            popcounts = np.bitwise_count(self.sets).ravel()
            self.n_before = np.cumsum(popcounts, dtype=np.intp) - popcounts

    def find(
        self, block: _Block, tree_ids: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> Iterator[Hits]:
        """Yield the hits for the visits given by the parallel arrays `tree_ids`, `rows` and `nodes`."""
        if self.tried.shape[1] == len(block.grid) and not tree_ids.any():
            yield from self._take_all(block, rows, nodes)
            return
        is_busy = np.bincount(nodes) >= BUSY_VISITS
        if is_busy.any():
            yield self._read_slots(
                block, tree_ids, rows, nodes, np.flatnonzero(is_busy)
            )
        remaining_visits = np.flatnonzero(~is_busy.take(nodes))
        find_hits = self._look_up if self.sets is None else self._intersect
        for visits, histogram_rows in find_hits(
            block, rows.take(remaining_visits), nodes.take(remaining_visits)
        ):
            yield remaining_visits.take(visits), histogram_rows

    def _read_slots(
        self,
        block: _Block,
        tree_ids: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
        busy_nodes: np.ndarray,
    ) -> Hits:
        """Scan the candidate slots of each of the `busy_nodes` and return the hits for rows that reach that node."""
        visit_by_row = np.full((tree_ids.max() + 1, block.grid.shape[1]), -1)
        visit_by_row.ravel()[tree_ids * block.grid.shape[1] + rows] = np.arange(
            len(rows)
        )
        node_by_row = np.append(nodes, -1).astype(np.int32).take(visit_by_row)
        tree_by_node = np.empty(len(self.tried), np.intp)
        tree_by_node[nodes] = tree_ids

        slots = self.tried[busy_nodes].ravel()
        length_by_slot = np.zeros(len(block.grid), np.intp)
        length_by_slot[block.slots] = block.lengths
        lengths = length_by_slot.take(slots)
        ends = np.cumsum(lengths)
        entries_per_node = lengths.reshape(len(busy_nodes), -1).sum(axis=1)
        entry_idx = np.repeat(np.cumsum(length_by_slot).take(slots) - ends, lengths)
        entry_idx += np.arange(len(entry_idx))
        tree_row_idx = np.repeat(
            tree_by_node[busy_nodes] * block.grid.shape[1], entries_per_node
        )
        tree_row_idx += block.rows.take(entry_idx)
        hits = np.flatnonzero(
            node_by_row.take(tree_row_idx)
            == np.repeat(busy_nodes.astype(np.int32), entries_per_node)
        )
        starts = np.repeat(
            self.starts[busy_nodes].ravel(),
            np.diff(np.searchsorted(hits, ends), prepend=0),
        )
        return visit_by_row.take(tree_row_idx.take(hits)), starts + block.bins.take(
            entry_idx.take(hits)
        )

    def _take_all(
        self, block: _Block, rows: np.ndarray, nodes: np.ndarray
    ) -> Iterator[Hits]:
        n_slots, n_rows = block.grid.shape
        visit_by_row = np.full(n_rows, -1)
        visit_by_row[rows] = np.arange(len(rows))
        visits = visit_by_row.take(block.rows)
        hits = np.flatnonzero(visits >= 0)
        visits = visits[hits]
        slots = np.repeat(block.slots, block.lengths)[hits]
        yield visits, self.starts.take(nodes[visits] * n_slots + slots) + block.bins[
            hits
        ]

    def _look_up(
        self, block: _Block, rows: np.ndarray, nodes: np.ndarray
    ) -> Iterator[Hits]:
        bin_values = block.grid.take(
            self.tried.take(nodes, axis=0) * block.grid.shape[1] + rows[:, None]
        ).ravel()
        hits = np.flatnonzero(bin_values != 0)
        visits, candidate_idx = np.divmod(hits, self.tried.shape[1])
        yield visits, self.starts[nodes[visits], candidate_idx] + bin_values[hits]

    def _intersect(
        self, block: _Block, rows: np.ndarray, nodes: np.ndarray
    ) -> Iterator[Hits]:
        n_rows = block.grid.shape[1]
        n_words = self.sets.shape[1]
        row_bitsets = _build_bitsets(
            block.rows, block.slots, block.lengths, n_rows, n_words
        )
        has_overlap = np.empty((len(rows), n_words), bool)
        for start in range(0, len(rows), VISITS_PER_BATCH):
            batch = slice(start, start + VISITS_PER_BATCH)
            overlap = row_bitsets.take(rows[batch], axis=0)
            overlap &= self.sets.take(nodes[batch], axis=0)
            np.not_equal(overlap, 0, out=has_overlap[batch])
        hits = np.flatnonzero(has_overlap)
        visits = hits // n_words
        words = hits - visits * n_words
        rows = rows.take(visits)
        word_idx = nodes.take(visits) * n_words + words
        cell_offsets = words * (64 * n_rows) + rows
        overlap = self.sets.take(word_idx) & row_bitsets.take(rows * n_words + words)
        while len(visits):
            lower_bits_mask = ~overlap & overlap - 1
            candidate_idx = self.n_before.take(word_idx) + np.bitwise_count(
                self.sets.take(word_idx) & lower_bits_mask
            )
            bin_values = block.grid.take(
                cell_offsets + np.bitwise_count(lower_bits_mask) * np.intp(n_rows)
            )
            yield visits, self.starts.take(candidate_idx) + bin_values
            overlap &= overlap - 1
            active = np.flatnonzero(overlap != 0)
            visits = visits[active]
            word_idx = word_idx[active]
            cell_offsets = cell_offsets[active]
            overlap = overlap[active]


def _build_histogram(
    batches: Iterator[pa.RecordBatch], routes: RoutingTable, search: SplitSearch
) -> np.ndarray:
    """Count the sampled rows in `batches` by open node, candidate slot, bin and class. Bin 0 is left empty."""
    n_slots = search.bins.n_slots
    n_classes = search.bins.n_classes
    n_trees = routes.trunks.shape[1]
    slot_index = _CandidateSlotIndex(search)
    histogram = np.zeros(search.widths().sum() * n_classes, np.int32)
    dtypes = (np.int32, np.uint16, np.uint16, search.bins.dtype, np.int32, np.uint8)
    for packed in (packed for batch in batches for packed in zip(*batch.columns)):
        slots, lengths, rows, bins, labels, weights = map(_unpack_array, packed, dtypes)
        n_rows = len(labels)
        block = _Block(
            np.zeros((n_slots, n_rows), bins.dtype),
            slots,
            lengths.astype(np.intp),
            rows,
            bins,
        )
        cell_idx = np.repeat(slots.astype(np.intp) * n_rows, block.lengths)
        cell_idx += rows
        block.grid.ravel()[cell_idx] = bins

        weights = weights.reshape(n_rows, n_trees).T.copy()
        sampled_visits = np.flatnonzero(
            weights * (routes.trunks[0, :, None] > 0).view(np.uint8) > 0
        )
        routed_visits, nodes = routes.follow(
            block.grid, search.bins.max_bins, sampled_visits
        )
        tree_ids = routed_visits // n_rows
        rows = routed_visits - tree_ids * n_rows
        labels = labels.take(rows)
        weights = weights.take(routed_visits).astype(np.int32)
        for visits, histogram_rows in slot_index.find(block, tree_ids, rows, nodes):
            np.add.at(
                histogram,
                histogram_rows * n_classes + labels.take(visits),
                weights.take(visits),
            )
    return histogram


def _choose_best_splits(
    histogram: np.ndarray, search: SplitSearch, node_offset: int
) -> pa.Table:
    """Choose the best splits for a group of nodes from their merged histogram.

    Ties are broken by the first candidate slot, then the first cut point.
    """
    bins = search.bins
    slots = search.tried.ravel()
    n_candidates = search.tried.shape[1]
    widths = search.widths().ravel()
    starts = np.cumsum(widths) - widths
    totals = np.repeat(search.class_counts, n_candidates, axis=0)
    histogram[starts] = totals - np.add.reduceat(histogram, starts)
    left_counts = np.cumsum(histogram, axis=0) - np.repeat(
        np.cumsum(totals, axis=0) - totals, widths, axis=0
    )

    category_ranks = {}
    for slot, n_values in bins.n_categories.items():
        candidates = np.flatnonzero(slots == slot)
        histogram_rows = starts[candidates, None] + np.arange(n_values)
        counts = histogram[histogram_rows]
        if n_subsets := bins.n_subsets(slot):
            subset_masks = (
                np.arange(1, n_subsets + 1)[:, None] >> np.arange(n_values) & 1
            )
            left_counts[starts[candidates, None] + np.arange(n_subsets)] = (
                subset_masks @ counts
            )
        else:
            scores = np.where(
                counts.any(axis=2),
                gini(counts) if bins.n_classes > 2 else counts[..., 1],
                np.inf,
            )
            order = np.argsort(scores, axis=1, kind="stable")
            left_counts[histogram_rows] = np.cumsum(
                np.take_along_axis(counts, order[..., None], axis=1), axis=1
            )
            category_ranks.update(zip(candidates, np.argsort(order, axis=1)))

    n_left = left_counts.sum(axis=1)
    n_rows = np.repeat(totals.sum(axis=1), widths)
    cuts = np.flatnonzero(np.minimum(n_left, n_rows - n_left) >= search.min_rows)
    candidates = np.searchsorted(starts, cuts, side="right") - 1
    left = left_counts[cuts]
    parent = totals[candidates]
    n_left = n_left[cuts]
    n_rows = n_rows[cuts]
    gains = (
        gini(parent)
        - n_left / n_rows * gini(left)
        - (n_rows - n_left) / n_rows * gini(parent - left)
    )
    max_gains = np.zeros(len(search.tried))
    np.maximum.at(max_gains, candidates // n_candidates, gains)
    best = np.flatnonzero(
        (gains == max_gains[candidates // n_candidates]) & (gains > 0)
    )
    nodes, first_idx = np.unique(candidates[best] // n_candidates, return_index=True)
    best = best[first_idx]
    candidates, cuts = candidates[best], cuts[best] - starts[candidates[best]]

    def build_right_mask(candidate: int, cut: int) -> bytes | None:
        if slots[candidate] not in bins.n_categories:
            return None
        if candidate in category_ranks:
            return (category_ranks[candidate] > cut).tobytes()
        return (
            (cut + 1) >> np.arange(bins.n_categories[slots[candidate]]) & 1 == 0
        ).tobytes()

    right_masks = list(map(build_right_mask, candidates, cuts))
    columns = [
        nodes + node_offset,
        slots[candidates].astype(np.int64),
        cuts,
        right_masks,
        gains[best],
        left[best].tolist(),
    ]
    return pa.table(columns, schema=_SPLITS_SCHEMA)
