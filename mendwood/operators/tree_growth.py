"""Train trees on sparse vectors, with one Spark job per batch of open nodes (nodes waiting to be split).

MLlib's learners store a bin for every slot of every row, which for hashed text is fifty times the row's sparse size.
This module builds the same trees from the stored entries only.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mendwood.local import collect_at_most
from mendwood.operators import tree_draws
from mendwood.operators.features import FeatureModel
from mendwood.operators.tree_bins import Bins
from mendwood.operators.tree_splits import RoutingTable, SplitSearch, best_splits
from mendwood.spec import Kind
from mendwood.workspace import ship_package

# Each task shuffles a histogram on every pass, so use one task per core unless rows per task fall outside these bounds.
MIN_TASK_ROWS = 8192
MAX_TASK_ROWS = 2_000_000
NONE = -1


class TrainingSet(NamedTuple):
    """The cached `Bins.blocks` of all training rows, and the class counts of each tree's sample."""

    bins: Bins
    blocks: DataFrame
    class_counts: np.ndarray


@contextmanager
def training_set(
    examples: DataFrame,
    features: FeatureModel,
    max_bins: int,
    seed: int,
    n_bootstraps: int,
) -> Iterator[TrainingSet]:
    """Bin and cache `examples` for reuse across fits within the context.

    If `n_bootstraps` is 0, a single tree uses every row exactly once.
    """
    spark = examples.sparkSession
    spec = features.spec
    n_rows = features.n_examples
    ship_package(spark)
    n_trees = max(n_bootstraps, 1)
    n_classes = max(features.classes.size, 2)
    n_categories = {
        f.slots.start: features.n_categories(f.name)
        for f in spec.layout
        if f.kind is Kind.CATEGORY
    }
    bins = Bins.fit(
        examples, n_rows, spec.n_slots, n_categories, n_classes, max_bins, seed
    )
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = min(
        n_cores * (1 + n_rows // (n_cores * MAX_TASK_ROWS)), 1 + n_rows // MIN_TASK_ROWS
    )
    blocks = (
        bins.blocks(examples, n_trees, seed if n_bootstraps else None)
        .repartition(n_tasks)
        .persist()
    )
    try:
        totals_df = (
            blocks.selectExpr("posexplode(class_counts)").groupBy("pos").sum("col")
        )
        class_counts = np.zeros(n_classes * n_trees, np.int64)
        for index, n_sampled in collect_at_most(
            totals_df, len(class_counts), "class counts"
        ):
            class_counts[index] = n_sampled
        yield TrainingSet(bins, blocks, class_counts.reshape(n_classes, n_trees).T)
    finally:
        blocks.unpersist()


class Trees:
    """The `nodes` of all trees in creation order. A node's right child is stored directly after its `left` child.

    Starting at a node's `first_side` offset, `sides` holds a 1 for each bin that goes right. Numeric splits share
    one segment of `sides`. Up to `level_depth`, every pass processed a full level, so training with a lower depth
    limit would produce the same nodes.
    """

    def __init__(self, bins: Bins, class_counts: np.ndarray, max_depth: int) -> None:
        self.bins = bins
        self.n_trees = len(class_counts)
        self.level_depth = max_depth
        self.sides = bytearray(bins.max_bins + 1) + b"\1" * bins.max_bins
        self.nodes = self._leaves(class_counts, np.arange(self.n_trees), NONE, 0)

    def _leaves(
        self,
        class_counts: np.ndarray,
        tree_ids: np.ndarray,
        parent: np.ndarray | int,
        depth: np.ndarray | int,
    ) -> np.ndarray:
        int32_fields = [
            (name, np.int32)
            for name in ("tree", "parent", "depth", "left", "slot", "last_left_bin")
        ]
        other_fields = [
            ("first_side", np.int64),
            ("gain", float),
            ("class_counts", np.int64, (self.bins.n_classes,)),
        ]
        nodes = np.full(len(class_counts), NONE, int32_fields + other_fields)
        nodes["class_counts"], nodes["tree"], nodes["parent"], nodes["depth"] = (
            class_counts,
            tree_ids,
            parent,
            depth,
        )
        return nodes

    def split(self, parents: np.ndarray, splits: pa.Table) -> None:
        """Apply the `splits` from `best_splits` to `parents` and append two leaves for each."""
        nodes = self.nodes
        for name in ("slot", "last_left_bin", "gain"):
            nodes[name][parents] = splits[name].to_numpy()
        nodes["left"][parents] = len(nodes) + 2 * np.arange(len(parents))
        nodes["first_side"][parents] = (
            self.bins.max_bins - nodes["last_left_bin"][parents]
        )
        for parent, right_mask in zip(parents, splits["right_categories"].to_pylist()):
            if right_mask is not None:
                nodes["first_side"][parent] = len(self.sides)
                self.sides += right_mask
        left_counts = (
            splits["left_counts"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(parents), -1)
        )
        counts = np.stack(
            [left_counts, nodes["class_counts"][parents] - left_counts], axis=1
        ).reshape(2 * len(parents), -1)
        parent_ids = np.repeat(parents, 2)
        self.nodes = np.append(
            nodes,
            self._leaves(
                counts,
                nodes["tree"][parent_ids],
                parent_ids,
                nodes["depth"][parent_ids] + 1,
            ),
        )

    def routes(self, open_nodes: np.ndarray) -> RoutingTable:
        """Build the routing table for the paths from the roots to `open_nodes`."""
        is_ancestor = np.zeros(len(self.nodes), bool)
        frontier = open_nodes
        while len(frontier := np.setdiff1d(self.nodes["parent"][frontier], [NONE])):
            is_ancestor[frontier] = True
        parents = self.nodes["parent"]
        has_state = np.where(parents == NONE, is_ancestor, is_ancestor[parents])
        has_state[open_nodes] = True
        state_by_node = np.cumsum(has_state) * has_state
        n_states = has_state.sum() + 1

        ancestors = self.nodes[is_ancestor]
        states = state_by_node[is_ancestor]
        slot = np.zeros(n_states, np.intp)
        first_side = np.zeros(n_states, np.intp)
        left = np.zeros(n_states, np.intp)
        slot[states], first_side[states], left[states] = (
            ancestors["slot"],
            ancestors["first_side"],
            state_by_node[ancestors["left"]],
        )
        open_node = np.full(n_states, NONE)
        open_states = state_by_node[open_nodes]
        open_node[open_states], left[open_states] = (
            np.arange(len(open_states)),
            open_states,
        )
        n_rows = self.nodes["class_counts"].sum(axis=1)
        majority_child = left.copy()
        majority_child[states] += (
            n_rows[ancestors["left"] + 1] > n_rows[ancestors["left"]]
        )
        majority_paths = [state_by_node[: self.n_trees]]
        for _ in range(self.nodes["depth"][open_nodes].max()):
            majority_paths.append(majority_child[majority_paths[-1]])
        return RoutingTable(
            np.array(majority_paths),
            slot,
            left,
            first_side,
            np.frombuffer(bytes(self.sides), np.uint8),
            open_node,
        )

    def pruned(self, max_depth: int) -> Iterator[np.ndarray]:
        """Yield each tree truncated to `max_depth`, with node indexes local to that tree.

        Splits whose leaves all predict the same class are pruned.
        """
        nodes = self.nodes.copy()
        predictions = nodes["class_counts"].argmax(axis=1)
        left = nodes["left"]
        keep_mask = nodes["depth"] <= max_depth
        left[nodes["depth"] >= max_depth] = NONE
        for depth in reversed(range(max_depth)):
            internal_ids = np.flatnonzero((nodes["depth"] == depth) & (left != NONE))
            left_ids = left[internal_ids]
            right_ids = left[internal_ids] + 1
            is_redundant = (
                (left[left_ids] == NONE)
                & (left[right_ids] == NONE)
                & (predictions[left_ids] == predictions[right_ids])
            )
            left[internal_ids[is_redundant]] = NONE
            keep_mask[left_ids[is_redundant]] = keep_mask[right_ids[is_redundant]] = (
                False
            )
        for tree_id in range(self.n_trees):
            node_ids = np.flatnonzero(keep_mask & (nodes["tree"] == tree_id))
            tree_nodes = nodes[node_ids]
            tree_nodes["left"] = np.where(
                tree_nodes["left"] == NONE,
                NONE,
                np.searchsorted(node_ids, tree_nodes["left"]),
            )
            yield tree_nodes


def grow_trees(
    training: TrainingSet,
    n_tried: int,
    max_depth: int,
    min_rows: int,
    seed: int,
    max_memory_mb: int,
) -> Trees:
    """Grow trees by choosing each node's best split among `n_tried` random slots.

    Each pass processes as many nodes as fit in `max_memory_mb`.
    """
    bins = training.bins
    trees = Trees(bins, training.class_counts, max_depth)
    bytes_per_slot = bins.sizes() * bins.n_classes * 8
    subset_batches = (
        tree_draws.slot_subsets(seed, batch_no, bins.n_slots, n_tried)
        for batch_no in count()
    )
    pending = np.arange(trees.n_trees)[::-1]
    subsets = np.empty((0, n_tried), np.uint8)
    while len(pending):
        if n_tried == bins.n_slots:
            subsets = np.broadcast_to(np.arange(n_tried), (len(pending), n_tried))
        while len(subsets) < len(pending):
            subsets = np.concatenate([subsets, next(subset_batches)])
        cumulative_bytes = np.cumsum(
            bytes_per_slot[subsets[: len(pending)]].sum(axis=1)
        )
        batch_size = max(
            np.searchsorted(cumulative_bytes, max_memory_mb << 20, side="right"), 1
        )
        node_batch = pending[:batch_size]
        pending = pending[batch_size:]
        if len(pending):
            trees.level_depth = min(trees.level_depth, trees.nodes["depth"][pending[0]])
        # Discard the subset of the first node over the memory budget; it is resampled in that node's own pass.
        candidate_slots = subsets[:batch_size]
        subsets = subsets[batch_size + bool(len(pending)) :]

        class_counts = trees.nodes["class_counts"][node_batch]
        is_open = (class_counts.sum(axis=1) >= 2 * min_rows) & (
            trees.nodes["depth"][node_batch] < max_depth
        )
        if not is_open.any():
            continue
        search = SplitSearch(
            bins, candidate_slots[is_open], class_counts[is_open], min_rows
        )
        splits = best_splits(training.blocks, trees.routes(node_batch[is_open]), search)
        if len(splits):
            trees.split(node_batch[is_open][splits["node"].to_numpy()], splits)
            pending = np.concatenate(
                [_splittable_children(trees, node_batch, max_depth)[::-1], pending]
            )
    return trees


def _splittable_children(
    trees: Trees, parents: np.ndarray, max_depth: int
) -> np.ndarray:
    """Return the children of `parents` that are impure and shallower than `max_depth`, grouped by tree."""
    nodes = trees.nodes
    tree_ids = trees.nodes["tree"][parents]
    ordered = np.concatenate(
        [
            parents[tree_ids == tree]
            for tree in tree_draws.tree_queue_order(np.unique(tree_ids).tolist())
        ]
    )
    left_ids = nodes["left"][ordered]
    children = (left_ids[left_ids != NONE, None] + np.arange(2)).ravel()
    is_impure = np.count_nonzero(nodes["class_counts"][children], axis=1) > 1
    return children[is_impure & (nodes["depth"][children] < max_depth)]
