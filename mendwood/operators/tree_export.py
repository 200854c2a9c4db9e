"""Export fitted trees as a human-readable node table that can be queried with SQL."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mendwood.local import create_local_dataframe
from mendwood.operators.classifiers import Classifier
from mendwood.operators.features import FeatureModel
from mendwood.spec import Kind
from mendwood.workspace import checkpoint, new_scratch_path

_NODES_SCHEMA = pa.schema(
    {
        "tree_no": pa.int32(),
        "node_no": pa.int64(),
        "slot": pa.int32(),
        "threshold": pa.float64(),
        "left_indexes": pa.list_(pa.int32()),
        "class_counts": pa.list_(pa.int64()),
    }
)


def _indexed_nodes(spark: SparkSession, classifier: Classifier) -> DataFrame:
    """Return the nodes, with left-branch categories as `left_indexes` into the classifier's category dictionaries."""
    if classifier.model is None:
        return create_local_dataframe(spark, [], from_arrow_schema(_NODES_SCHEMA))

    def renumber_nodes(tree: pa.Table) -> pa.Table:
        nodes_by_id = {node["id"]: node for node in tree.to_pylist()}

        def walk_subtree(node: dict, node_no: int) -> Iterator[dict]:
            counts = [int(count) for count in node["impurityStats"]]
            row = {
                "tree_no": node["treeID"] + 1,
                "node_no": node_no,
                "class_counts": counts,
            }
            children = [
                nodes_by_id[child_id]
                for child_id in (node["leftChild"], node["rightChild"])
                if child_id >= 0
            ]
            slot, split_values, n_categories = node["split"].values()
            if children and n_categories < 0:
                row |= {"slot": slot, "threshold": split_values[0]}
            elif children:
                left_indexes = {int(index) for index in split_values}
                # The last index is a catch-all whose values cannot be enumerated. Invert the split so it goes right.
                if n_categories - 1 in left_indexes:
                    left_indexes = set(range(n_categories)) - left_indexes
                    children.reverse()
                row |= {"slot": slot, "left_indexes": sorted(left_indexes)}
            yield row
            for side, child in enumerate(children):
                yield from walk_subtree(child, 2 * node_no + side)

        return pa.Table.from_pylist(
            list(walk_subtree(nodes_by_id[0], node_no=1)), _NODES_SCHEMA
        )

    # PySpark only exposes the nodes through the saved model. Each task holds one tree
    # in memory, and its size is bounded by `max_depth`.
    model_path = new_scratch_path(spark, "trees")
    classifier.model.save(model_path)
    saved_df = spark.read.parquet(f"{model_path}/data")
    is_forest = isinstance(classifier.model, RandomForestClassificationModel)
    nodes_df = (
        saved_df.select("treeID", "nodeData.*")
        if is_forest
        else saved_df.selectExpr("0 AS treeID", "*")
    )
    return nodes_df.groupBy("treeID").applyInArrow(
        renumber_nodes, from_arrow_schema(_NODES_SCHEMA)
    )


def export_tree_nodes(
    spark: SparkSession, classifier: Classifier, index_model: FeatureModel | None = None
) -> DataFrame:
    """Return one row per node of each tree. The root is 1, and node n has children 2n (left) and 2n + 1 (right).

    An internal node splits on a `slot` of the feature vector. Numeric values up to `threshold` go left, as do the
    categories in `left_values`; all other categories go right. `left_indexes` holds the ascending indexes of
    `left_values` in `index_model`, which defaults to the classifier's feature model. `class_counts` holds the node's
    training row counts in class order.
    """
    nodes_df = checkpoint(_indexed_nodes(spark, classifier))
    left_indexes_df = nodes_df.selectExpr(
        "tree_no", "node_no", "slot", "explode(left_indexes) AS own_index"
    )
    values_df = create_local_dataframe(
        spark, [], "tree_no int, node_no bigint, index int, value string"
    )
    for feature in classifier.features.spec.layout:
        if feature.kind is Kind.CATEGORY:
            splits_df = left_indexes_df.where(f"slot = {feature.slots.start}")
            decoded_df = classifier.features.categories[feature.name].decode(
                splits_df, "own_index", "value"
            )
            indexed_df = (
                (index_model or classifier.features)
                .categories[feature.name]
                .encode(decoded_df, "value", "index")
            )
            values_df = values_df.union(indexed_df.select(values_df.columns))
    lists_df = values_df.groupBy("tree_no", "node_no").agg(
        F.expr("sort_array(collect_list(struct(index, value))) AS left")
    )
    lists_df = lists_df.selectExpr(
        "tree_no", "node_no", "left.index AS left_indexes", "left.value AS left_values"
    )
    return nodes_df.drop("left_indexes").join(lists_df, ["tree_no", "node_no"], "left")


def export_portable_nodes(
    spark: SparkSession, classifier: Classifier, model_id: int
) -> DataFrame:
    """Export the nodes in the `SavedTrees` format, which splits on cleaned columns and needs no fitted feature model.

    TF-IDF thresholds are converted to raw term count thresholds, and category indexes to names.
    """
    features, slot_rows = classifier.features, []
    for feature in features.spec.layout:
        if feature.kind is Kind.TEXT:
            bucket_idfs = enumerate(features.idf[feature.name])
            slot_rows += [
                (feature.slots[bucket], feature.name, bucket, idf)
                for bucket, idf in bucket_idfs
            ]
        else:
            slot_rows.append((feature.slots.start, feature.name, None, None))
    slot_lookup_df = create_local_dataframe(
        spark, slot_rows, "slot int, feature string, bucket_no int, idf double"
    )

    # Multiply back by the IDF so a count whose weight is exactly at the threshold is routed as in the fitted tree.
    nearest_count_sql = "rint(threshold / idf)"
    count_threshold_sql = (
        f"{nearest_count_sql} + IF({nearest_count_sql} * idf <= threshold, 0.5D, -0.5D)"
    )
    return (
        export_tree_nodes(spark, classifier)
        .join(slot_lookup_df, "slot", "left")
        .selectExpr(
            f"{model_id}L AS model_id",
            "tree_no",
            "node_no",
            "feature",
            "bucket_no",
            f"coalesce({count_threshold_sql}, threshold) AS threshold",
            "left_values AS left_zones",
            f"slice(class_counts, 1, {features.classes.size}) AS class_counts",
        )
    )
