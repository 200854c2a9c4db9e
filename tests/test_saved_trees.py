import numpy as np
import pytest

from mendwood.local import create_local_dataframe
from mendwood.operators.classifiers import TREE, TreeSettings
from mendwood.operators.cleaning import clean_table
from mendwood.operators.experiment import JobOptions, classify_table
from mendwood.operators.saved_trees import SavedTrees, prune
from mendwood.operators.tree_export import export_portable_nodes
from mendwood.plans import saved_models, training
from mendwood.plans.inputs import read_cleaned_profiles, with_stop_words
from mendwood.profiles import PROFILES
from mendwood.sources.tables import read_table
from mendwood.spec import Kind, TableSpec
from tests.helpers import sorted_rows

NODE_TRAFFIC_SCHEMA = "model_id bigint, tree_no int, node_no bigint, is_leaf boolean, n_rows bigint, n_correct bigint"


def test_exported_forest_predictions_match_fitted_model(spark, sample_dir, tmp_path):
    nodes_df = training.export_forest_nodes(spark, sample_dir, str(tmp_path))
    catalog_df = read_table(spark, str(tmp_path), "model_catalog")
    saved_trees = SavedTrees.load(
        nodes_df, catalog_df, with_stop_words(spark, sample_dir)
    )
    actual = (
        saved_trees.score(read_cleaned_profiles(spark, sample_dir), ["row_id"])
        .orderBy("row_id")
        .toPandas()
    )
    expected = (
        training.train_random_forest(spark, sample_dir).orderBy("row_id").toPandas()
    )
    assert actual.predicted_label.tolist() == expected.predicted_gender.tolist()
    np.testing.assert_allclose(
        actual.confidence, expected[["p_brand", "p_female", "p_male"]].max(axis=1)
    )


@pytest.mark.parametrize("rare_class", ["a", "b"])
def test_export_preserves_routing_of_rare_and_unseen_categories(spark, rare_class):
    spec = TableSpec(key=("id",), label="y", inputs={"shop": Kind.CATEGORY})
    shop_expr = "IF(id % 5 = 0, id, id % 5) AS shop"
    df = spark.range(900).selectExpr(
        "id",
        shop_expr,
        f"IF(id % 5 = 0, '{rare_class}', IF(id % 5 = 1, 'a', 'b')) AS y",
    )
    experiment = classify_table(df, spec, JobOptions(models=(TreeSettings(),)))
    tree = experiment.classifiers[TREE]

    catalog_df = create_local_dataframe(
        spark,
        [(1, tree.features.classes.values)],
        "model_id bigint, class_names array<string>",
    )
    scored_df = SavedTrees.load(
        export_portable_nodes(spark, tree, 1), catalog_df, spec
    ).score(clean_table(df, spec), ["id"])
    expected_df = experiment.predictions().select("id", "predicted_label")
    assert sorted_rows(scored_df.select(expected_df.columns)) == sorted_rows(
        expected_df
    )
    assert (
        experiment.predictions()
        .where("split_name = 'train' AND predicted_label <> y")
        .count()
        == 0
    )


def test_results_are_independent_of_arrow_batch_size(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    for job in (
        saved_models.score_saved_models,
        saved_models.saved_node_traffic,
        saved_models.forest_size_curve,
    ):
        assert sorted_rows(job(session, awkward_dir)) == sorted_rows(
            job(spark, awkward_dir)
        )


def test_prune_collapses_subtrees_on_ties_and_is_idempotent(spark):
    node_counts = {
        1: (20, 8),
        2: (10, 7),
        3: (10, 5),
        4: (5, 4),
        5: (5, 3),
        6: (5, 5),
        7: (5, 4),
    }
    traffic_df = create_local_dataframe(
        spark,
        [
            (1, 1, node_no, node_no > 3, *counts)
            for node_no, counts in node_counts.items()
        ],
        NODE_TRAFFIC_SCHEMA,
    )
    pruned_df = prune(traffic_df)
    expected = [(1, False, 4), (2, True, 3), (3, False, 1), (6, True, 0), (7, True, 1)]
    assert sorted_rows(pruned_df.select("node_no", "is_leaf", "n_errors")) == expected
    pruned_traffic_df = pruned_df.join(
        traffic_df.select("node_no", "n_correct"), "node_no"
    ).select(traffic_df.columns)
    assert sorted_rows(prune(pruned_traffic_df)) == sorted_rows(pruned_df)


def test_load_rejects_model_with_missing_node(spark, awkward_dir):
    nodes_df, catalog_df = (
        read_table(spark, awkward_dir, name)
        for name in ("model_nodes", "model_catalog")
    )
    with pytest.raises(ValueError, match="Tree 1 of model 3 lacks node 2"):
        SavedTrees.load(
            nodes_df.where("model_id = 3 AND node_no <> 2"), catalog_df, PROFILES
        )


def test_scores_forest_with_over_a_million_nodes(spark):
    """Each of nine full trees binary-searches 65,536 leaves for x, and each leaf predicts the parity of its x."""
    depth_expr = "CAST(floor(log2(node_no + 0.5)) AS INT)"
    nodes_df = spark.range(1, 1 << 17).selectExpr(
        "1L AS model_id", "explode(sequence(1, 9)) AS tree_no", "id AS node_no"
    )
    nodes_df = nodes_df.selectExpr(
        "*",
        "IF(node_no < 65536, 'x', NULL) AS feature",
        "CAST(NULL AS INT) AS bucket_no",
        f"(node_no + 0.5D - shiftleft(1, {depth_expr})) * shiftright(65536, {depth_expr}) - 0.5D AS threshold",
        "CAST(NULL AS ARRAY<STRING>) AS left_zones",
        "array(1 - node_no % 2, node_no % 2) AS class_counts",
    )
    catalog_df = create_local_dataframe(
        spark, [(1, ["even", "odd"])], "model_id bigint, class_names array<string>"
    )
    saved_trees = SavedTrees.load(
        nodes_df,
        catalog_df,
        TableSpec(key=("id",), label="y", inputs={"x": Kind.NUMBER}),
    )
    scored_df = saved_trees.score(
        spark.range(0, 65536, 7).selectExpr("id", "double(id) AS x"), ["id"]
    )
    predictions_df = scored_df.selectExpr(
        "id % 2", "predicted_label", "confidence"
    ).distinct()
    assert sorted_rows(predictions_df) == [(0, "even", 1), (1, "odd", 1)]
