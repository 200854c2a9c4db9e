"""Grown trees as MLlib models, which score rows, rank slots and are stored like any other."""

import json
import time

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import SparkSession

from mendwood.local import create_local_dataframe
from mendwood.operators.tree_growth import NONE, Trees
from mendwood.operators.tree_splits import gini
from mendwood.sources import filesystem
from mendwood.workspace import new_scratch_path

_SPLIT_FIELDS = {
    "featureIndex": pa.int32(),
    "leftCategoriesOrThreshold": pa.list_(pa.float64()),
    "numCategories": pa.int32(),
}


def to_mllib_model(
    spark: SparkSession,
    trees: Trees,
    estimator: DecisionTreeClassifier | RandomForestClassifier,
) -> DecisionTreeClassificationModel | RandomForestClassificationModel:
    """The model with these trees and the parameters of `estimator`. MLlib takes nodes only in its stored form."""
    parameters = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }

    def described(kind: type, uid: str, values: dict) -> str:
        header = {
            "class": f"org.apache.spark.ml.classification.{kind.__name__}",
            "uid": uid,
        }
        origin = {
            "timestamp": time.time_ns() // 1_000_000,
            "sparkVersion": spark.version,
        }
        sizes = {
            "numFeatures": trees.bins.n_slots,
            "numClasses": trees.bins.n_classes,
            "numTrees": trees.n_trees,
        }
        return json.dumps(
            header | origin | sizes | {"paramMap": values, "defaultParamMap": {}}
        )

    tables = [
        _to_mllib_nodes(trees, tree, nodes)
        for tree, nodes in enumerate(trees.pruned(estimator.getMaxDepth()))
    ]
    nodes = spark.createDataFrame(pa.concat_tables(tables))
    kind, folder = DecisionTreeClassificationModel, new_scratch_path(
        spark, "grown-trees"
    )
    try:
        if isinstance(estimator, RandomForestClassifier):
            members = [
                (tree, described(kind, f"{estimator.uid}_{tree}", {}), 1.0)
                for tree in range(trees.n_trees)
            ]
            listed = create_local_dataframe(
                spark, members, "treeID int, metadata string, weights double"
            )
            listed.coalesce(1).write.parquet(f"{folder}/treesMetadata")
            nodes.selectExpr(
                "treeID", "struct(* EXCEPT (treeID)) AS nodeData"
            ).write.parquet(f"{folder}/data")
            kind = RandomForestClassificationModel
        else:
            nodes.drop("treeID").coalesce(1).write.parquet(f"{folder}/data")
        metadata = described(kind, estimator.uid, parameters)
        filesystem.write_new_file(
            spark, f"{folder}/metadata/part-00000", metadata.encode()
        )
        return kind.read().session(spark).load(folder)
    finally:
        filesystem.remove_folder(spark, folder)


def _to_mllib_nodes(trees: Trees, tree: int, nodes: np.ndarray) -> pa.Table:
    def test(
        left: int, slot: int, last_left_bin: int, first_side: int
    ) -> tuple[int, list[float], int]:
        if left == NONE:
            return NONE, [], NONE
        if slot not in trees.bins.n_categories:
            return slot, [trees.bins.borders[slot][last_left_bin]], NONE
        sides = trees.sides[first_side : first_side + trees.bins.n_categories[slot]]
        return (
            slot,
            [float(index) for index, side in enumerate(sides) if not side],
            len(sides),
        )

    tests = [
        test(*node)
        for node in nodes[["left", "slot", "last_left_bin", "first_side"]].tolist()
    ]
    counts = nodes["class_counts"]
    is_leaf = nodes["left"] == NONE
    return pa.table(
        {
            "treeID": np.full(len(nodes), tree, np.int32),
            "id": np.arange(len(nodes), dtype=np.int32),
            "prediction": counts.argmax(axis=1).astype(float),
            "impurity": gini(counts),
            "impurityStats": counts.astype(float).tolist(),
            "rawCount": counts.sum(axis=1),
            "gain": np.where(is_leaf, NONE, nodes["gain"]),
            "leftChild": nodes["left"].copy(),
            "rightChild": np.where(is_leaf, NONE, nodes["left"] + 1),
            "split": pa.array(tests, pa.struct(_SPLIT_FIELDS)),
        }
    )
