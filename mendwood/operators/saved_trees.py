"""Score, evaluate and prune decision trees and forests stored as a node table.

Each tree is flattened to a file in shared storage. A task memory-maps the files one at a time and traverses each tree
with its own rows, so a forest can have any number of nodes. Joining rows to nodes would instead shuffle every row once
per tree and level, with all rows skewed onto a single root node.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from mendwood.functions.quoting import identifier
from mendwood.local import collect_at_most
from mendwood.operators import terms
from mendwood.operators.tree_walk import (
    BatchInputs,
    TreeModel,
    Tree,
    levels,
    most_probable_class,
)
from mendwood.sources import filesystem
from mendwood.sources.arrow_files import save_batch
from mendwood.spec import Kind, TableSpec
from mendwood.workspace import new_scratch_path, ship_package

# Only tree metadata is collected to the driver. The tree count is a hyperparameter and does not grow with the data.
MAX_TREES = 100_000

NODE_KEY = ["model_id", "tree_no", "node_no"]

_FLAT_TREES_SCHEMA = pa.schema(
    {
        "model_id": pa.int64(),
        "tree_no": pa.int32(),
        "file": pa.string(),
        "tested": pa.list_(pa.string()),
        "n_classes": pa.int32(),
        "missing": pa.int64(),
    }
)

# Takes a model, a batch's inputs and its passthrough columns, and returns result columns keyed by name.
BatchResultFn = Callable[[TreeModel, BatchInputs, pa.StructArray], dict]


@dataclass(frozen=True)
class SavedTrees:
    """Saved tree models for batch or streaming inference on cleaned rows.

    Attributes:
        spec: the table spec of the input rows.
        nodes: the node table, joined with each model's `class_names`.
        tested: the cleaned columns used as a split feature by at least one node.
        models: a mapping from `model_id` to `TreeModel`.
    """

    spec: TableSpec
    nodes: DataFrame
    tested: tuple[str, ...]
    models: Mapping[int, TreeModel]

    @classmethod
    def load(
        cls, nodes_df: DataFrame, catalog_df: DataFrame, spec: TableSpec
    ) -> SavedTrees:
        """Load the models in `nodes_df`. Those without `class_names` in `catalog_df` predict null labels.

        Each node has `model_id`, `tree_no`, `node_no` and `class_counts`. The root is node 1, and node n has
        children 2n (left) and 2n + 1. Internal nodes also have a `feature`. A row goes left if its value is
        in `left_zones` or is at most `threshold`; for text features, the value is the term count in `bucket_no`.
        """
        spark = nodes_df.sparkSession
        class_names_df = catalog_df.select("model_id", "class_names")
        ship_package(spark)
        folder = new_scratch_path(spark, "flat-trees")
        filesystem.make_folder(spark, folder)
        uri = filesystem.uri(spark, folder)

        def write_flat_tree(key: tuple, tree: pa.Table) -> pa.Table:
            (model_id, tree_no), (flat_tree, missing_node) = (
                part.as_py() for part in key
            ), Tree.flatten(tree)
            save_batch(flat_tree, path := f"{uri}/{model_id}_{tree_no}.arrow")
            features = tree["feature"].drop_null().unique().to_pylist()
            n_classes = len(tree["class_counts"][0])
            return pa.table(
                [
                    [value]
                    for value in (
                        model_id,
                        tree_no,
                        path,
                        features,
                        n_classes,
                        missing_node,
                    )
                ],
                _FLAT_TREES_SCHEMA,
            )

        flat_trees_df = nodes_df.groupBy("model_id", "tree_no").applyInArrow(
            write_flat_tree, from_arrow_schema(_FLAT_TREES_SCHEMA)
        )
        models, split_features = {}, set()
        for tree in collect_at_most(
            flat_trees_df.join(class_names_df, "model_id", "left"),
            MAX_TREES,
            "saved trees",
        ):
            if tree.missing:
                raise ValueError(
                    f"Tree {tree.tree_no} of model {tree.model_id} lacks node {tree.missing}."
                )
            model = models.setdefault(
                tree.model_id,
                TreeModel(tree.class_names or [None] * tree.n_classes, {}),
            )
            model.tree_files[tree.tree_no] = tree.file
            split_features.update(tree.tested)
        return cls(
            spec,
            nodes_df.join(class_names_df, "model_id", "left"),
            tuple(sorted(split_features)),
            models,
        )

    def score(self, cleaned_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return `model_id`, `keep_cols`, `predicted_index`, `predicted_label` and `confidence` per model and row."""

        def predict(
            model: TreeModel, inputs: BatchInputs, passthrough: pa.StructArray
        ) -> dict:
            (probabilities,) = deque(model.running_probabilities(inputs), maxlen=1)
            predictions = most_probable_class(probabilities)
            return {
                "_kept": passthrough,
                "predicted_index": predictions,
                "predicted_label": pa.array(model.class_names, pa.string()).take(
                    predictions
                ),
                "confidence": probabilities[np.arange(inputs.n_rows), predictions],
            }

        score_schema = StructType.fromDDL(
            "predicted_index int, predicted_label string, confidence double"
        )
        schema = StructType(list(score_schema)).add(
            "_kept", cleaned_df.select(*keep_cols).schema.toNullable()
        )
        return self._walk(cleaned_df, keep_cols, predict, schema).select(
            "model_id", "_kept.*", *score_schema.names
        )

    def node_traffic(self, cleaned_df: DataFrame) -> DataFrame:
        """Return per-node statistics: `is_leaf`, the majority `node_label`, `n_rows` reaching it, and `n_correct`."""

        def count_node_visits(
            model: TreeModel, inputs: BatchInputs, passthrough: pa.StructArray
        ) -> dict:
            labels = model.class_indexes(passthrough.field(0))
            counts = []
            for tree_no, tree in model.trees():
                rows, nodes = map(np.concatenate, zip(*levels(tree, inputs)))
                visited, inverse = np.unique(nodes, return_inverse=True)
                is_correct = (
                    labels[rows] == tree.class_counts[visited].argmax(axis=1)[inverse]
                )
                n_correct = np.bincount(inverse[is_correct], minlength=len(visited))
                counts.append(
                    [
                        np.full(len(visited), tree_no),
                        tree.node_no[visited],
                        np.bincount(inverse),
                        n_correct,
                    ]
                )
            return dict(
                zip(("tree_no", "node_no", "n_rows", "n_correct"), np.hstack(counts))
            )

        schema = StructType.fromDDL(
            "tree_no int, node_no bigint, n_rows bigint, n_correct bigint"
        )
        totals_df = _sum_by_keys(
            self._walk(cleaned_df, [self.spec.label], count_node_visits, schema),
            NODE_KEY,
        )
        return self.nodes.join(totals_df, NODE_KEY, "left").selectExpr(
            *NODE_KEY,
            "feature IS NULL AS is_leaf",
            "get(class_names, CAST(array_position(class_counts, array_max(class_counts)) AS INT) - 1) AS node_label",
            "coalesce(n_rows, 0) AS n_rows",
            "coalesce(n_correct, 0) AS n_correct",
        )

    def size_curve(self, cleaned_df: DataFrame) -> DataFrame:
        """Return each model's accuracy with its first `n_trees` trees, and how many predictions the last changed."""

        def evaluate_batch(
            model: TreeModel, inputs: BatchInputs, passthrough: pa.StructArray
        ) -> dict:
            predictions = np.array(
                [
                    most_probable_class(probs)
                    for probs in model.running_probabilities(inputs)
                ]
            )
            return {
                "n_trees": np.arange(1, len(predictions) + 1),
                "n_rows": np.full(len(predictions), inputs.n_rows),
                "n_correct": np.count_nonzero(
                    predictions == model.class_indexes(passthrough.field(0)), axis=1
                ),
                "n_changed": np.count_nonzero(
                    np.diff(predictions, axis=0, prepend=predictions[:1]), axis=1
                ),
            }

        schema = StructType.fromDDL(
            "n_trees int, n_rows bigint, n_correct bigint, n_changed bigint"
        )
        totals_df = _sum_by_keys(
            self._walk(cleaned_df, [self.spec.label], evaluate_batch, schema),
            ["model_id", "n_trees"],
        )
        return totals_df.selectExpr(
            "* EXCEPT (n_changed)", "n_correct / n_rows AS accuracy", "n_changed"
        )

    def _walk(
        self,
        cleaned_df: DataFrame,
        keep_cols: Sequence[str],
        batch_fn: BatchResultFn,
        schema: StructType,
    ) -> DataFrame:
        """Apply `batch_fn` to each model and Arrow batch, returning `model_id` and the columns in `schema`."""
        models, split_features = self.models, self.tested
        output_schema = StructType([self.nodes.schema["model_id"], *schema])
        arrow_schema = to_arrow_schema(output_schema)

        def apply_models(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                inputs = BatchInputs(batch, split_features)
                for model_id, model in models.items():
                    result = pa.record_batch(batch_fn(model, inputs, batch["_kept"]))
                    with_model_id = result.append_column(
                        "model_id", pa.repeat(model_id, result.num_rows)
                    )
                    yield with_model_id.select(arrow_schema.names).cast(arrow_schema)

        text_cols = self.spec.of_kind(Kind.TEXT)
        feature_exprs = [
            f"{identifier(terms.counts_column(n) if n in text_cols else n)} AS {identifier(n)}"
            for n in split_features
        ]
        counts_df = terms.count_terms(
            cleaned_df.withColumn("_kept", F.struct(*keep_cols)), self.spec
        )
        return (
            terms.unpack_counts(counts_df, self.spec)
            .selectExpr("_kept", *feature_exprs)
            .mapInArrow(apply_models, output_schema)
        )


def _sum_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in df.columns if name not in keys)
    )


def prune(node_stats_df: DataFrame) -> DataFrame:
    """Apply reduced-error pruning, using `node_traffic` statistics computed on held-out data.

    A node becomes a leaf if that causes no more errors than its pruned subtrees do. Returns the
    remaining nodes, with `is_leaf` updated and `n_errors` in place of `n_correct`. Each task holds
    the counts of one tree in memory, so memory use is bounded by tree depth.
    """

    def prune_tree(tree: pa.Table) -> pa.Table:
        nodes = {node["node_no"]: node for node in tree.to_pylist()}

        def prune_subtree(node_no: int) -> list[dict]:
            node = nodes[node_no]
            if not node["is_leaf"]:
                left = prune_subtree(2 * node_no)
                right = prune_subtree(2 * node_no + 1)
                subtree_errors = left[0]["n_errors"] + right[0]["n_errors"]
                if subtree_errors < node["n_errors"]:
                    return [node | {"n_errors": subtree_errors}, *left, *right]
            return [node | {"is_leaf": True}]

        return pa.Table.from_pylist(prune_subtree(1), tree.schema)

    node_errors_df = node_stats_df.selectExpr(
        "* EXCEPT (n_correct)", "n_rows - n_correct AS n_errors"
    )
    return node_errors_df.groupBy("model_id", "tree_no").applyInArrow(
        prune_tree, node_errors_df.schema
    )
