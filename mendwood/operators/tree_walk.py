"""Executor-side tree traversal for `saved_trees`, vectorized over all rows of a batch one level at a time."""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mendwood.sources.arrow_files import memory_map_batch

TIE_TOLERANCE = 1e-9
MAX_OPEN_TREES = 64
LEAF = -1


def _encode_pair_keys(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Pack each pair into an order-preserving int64 key. A `low` value of -1 never matches a valid key."""
    return (high.astype(np.int64) << 32) + low


class Tree:
    """A tree stored as flat arrays sorted by node number. A node's right child directly follows its `left` child."""

    def __init__(self, nodes: pa.RecordBatch) -> None:
        self.node_no = nodes["node_no"].to_numpy()
        self.left = nodes["left"].to_numpy()
        self.bucket_no = nodes["bucket_no"].to_numpy()
        self.threshold = nodes["threshold"].to_numpy()
        self.class_counts = (
            nodes["class_counts"].flatten().to_numpy().reshape(len(nodes), -1)
        )
        self.features = nodes["feature"].dictionary.to_pylist()
        self.feature_no = nodes["feature"].indices.to_numpy()
        self.left_zones = nodes["left_zones"]

    @staticmethod
    def flatten(nodes: pa.Table) -> tuple[pa.RecordBatch, int | None]:
        """Return the nodes in the format `Tree` reads, and the number of the first missing required node, if any."""
        nodes = nodes.sort_by("node_no")
        node_nos, first_idx = np.unique(nodes["node_no"].to_numpy(), return_index=True)
        (nodes,) = nodes.take(first_idx).combine_chunks().to_batches()
        is_internal = nodes["feature"].is_valid().to_numpy(zero_copy_only=False)
        missing = np.setdiff1d(
            np.concatenate(
                [[1], 2 * node_nos[is_internal], 2 * node_nos[is_internal] + 1]
            ),
            node_nos,
        )
        columns = {
            "node_no": node_nos,
            "left": np.where(
                is_internal, np.searchsorted(node_nos, 2 * node_nos), LEAF
            ),
            "feature": nodes["feature"].fill_null("").dictionary_encode(),
            "bucket_no": nodes["bucket_no"].fill_null(-1),
            "threshold": nodes["threshold"].fill_null(np.nan),
            "left_zones": nodes["left_zones"],
            "class_counts": nodes["class_counts"],
        }
        return pa.record_batch(columns), int(missing[0]) if len(missing) else None


@lru_cache(MAX_OPEN_TREES)
def open_tree(uri: str) -> Tree:
    return Tree(memory_map_batch(uri))


class BatchInputs:
    """The feature columns of one batch, laid out for vectorized split evaluation with a different node per row.

    String columns are categorical. Struct columns hold hashed term counts as ascending `indices` and their `values`.
    """

    def __init__(self, batch: pa.RecordBatch, names: Sequence[str]) -> None:
        self.n_rows = batch.num_rows
        self._numbers = {}
        self._categories = {}
        self._terms = {}
        for name in names:
            column = batch[name]
            if pa.types.is_struct(column.type):
                buckets = column.field("indices")
                counts = column.field("values").flatten().to_numpy()
                keys = _encode_pair_keys(
                    buckets.value_parent_indices().to_numpy(),
                    buckets.flatten().to_numpy(),
                )
                self._terms[name] = np.append(keys, np.iinfo(np.int64).max), np.append(
                    counts, 0
                )
            elif pa.types.is_string(column.type) or pa.types.is_large_string(
                column.type
            ):
                self._categories[name] = column.dictionary_encode(
                    null_encoding="encode"
                )
            else:
                self._numbers[name] = column.to_numpy(zero_copy_only=False)

    def go_left(
        self, feature: str, rows: np.ndarray, tree: Tree, nodes: np.ndarray
    ) -> np.ndarray:
        """Return whether each row goes left at its node's split on `feature`. A missing threshold sends rows right."""
        if feature in self._categories:
            encoded, (split_nodes, split_by_row) = self._categories[feature], np.unique(
                nodes, return_inverse=True
            )
            left_categories = tree.left_zones.take(split_nodes)
            codes = (
                pc.index_in(left_categories.flatten(), encoded.dictionary)
                .fill_null(-1)
                .to_numpy()
            )
            left_keys = _encode_pair_keys(
                left_categories.value_parent_indices().to_numpy(), codes
            )
            return np.isin(
                _encode_pair_keys(split_by_row, encoded.indices.to_numpy()[rows]),
                left_keys,
            )
        if feature in self._terms:
            (keys, counts), lookup_keys = self._terms[feature], _encode_pair_keys(
                rows, tree.bucket_no[nodes]
            )
            positions = np.searchsorted(keys, lookup_keys)
            return (
                np.where(keys[positions] == lookup_keys, counts[positions], 0)
                <= tree.threshold[nodes]
            )
        return self._numbers[feature][rows] <= tree.threshold[nodes]


def levels(tree: Tree, inputs: BatchInputs) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth, yield the rows that reach it and their current nodes."""
    rows = np.arange(inputs.n_rows)
    nodes = np.full(inputs.n_rows, np.searchsorted(tree.node_no, 1))
    while len(rows):
        yield rows, nodes
        is_internal = tree.left[nodes] != LEAF
        rows = rows[is_internal]
        nodes = nodes[is_internal]
        split_features = tree.feature_no[nodes]
        children = tree.left[nodes] + 1
        for feature_no in np.flatnonzero(np.bincount(split_features)):
            positions = np.flatnonzero(split_features == feature_no)
            children[positions] -= inputs.go_left(
                tree.features[feature_no], rows[positions], tree, nodes[positions]
            )
        nodes = children


class TreeModel(NamedTuple):
    """A decision tree or forest, with class names in `class_counts` order and file URIs keyed by tree number."""

    class_names: Sequence[str | None]
    tree_files: dict[int, str]

    def trees(self) -> Iterator[tuple[int, Tree]]:
        """Load the trees lazily and in order, so the whole forest does not have to fit in memory."""
        return (
            (tree_no, open_tree(uri))
            for tree_no, uri in sorted(self.tree_files.items())
        )

    def class_indexes(self, labels: pa.Array) -> np.ndarray:
        """Return the class index of each label, or -1 for unknown labels."""
        return (
            pc.index_in(labels, pa.array(self.class_names, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )

    def running_probabilities(self, inputs: BatchInputs) -> Iterator[np.ndarray]:
        """Yield the running mean of each row's class probabilities after each tree."""
        total = np.zeros((inputs.n_rows, len(self.class_names)))
        leaves = np.empty(inputs.n_rows, np.intp)
        for n_trees, (_, tree) in enumerate(self.trees(), start=1):
            for rows, nodes in levels(tree, inputs):
                leaves[rows] = nodes
            counts = tree.class_counts[leaves]
            total += counts / counts.sum(axis=1, keepdims=True)
            yield total / n_trees


def most_probable_class(probabilities: np.ndarray) -> np.ndarray:
    """Return each row's most probable class, breaking ties by the lowest class index."""
    return np.argmax(
        probabilities >= probabilities.max(axis=1, keepdims=True) - TIE_TOLERANCE,
        axis=1,
    )
