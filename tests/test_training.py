"""Trained models have no fixed expected output, so these tests check synthetic rules, invariants and held-out accuracy."""

import hashlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from mendwood.local import create_local_dataframe
from mendwood.operators.classifiers import (
    FOREST,
    TREE,
    Classifier,
    ForestSettings,
    TreeSettings,
)
from mendwood.operators.cleaning import clean_table
from mendwood.operators.experiment import (
    COMPATIBLE,
    HOLDOUT,
    PARITY,
    JobOptions,
    classify_table,
)
from mendwood.operators.model_selection import tune
from mendwood.operators.splitting import IS_TEST, keyed_split
from mendwood.plans import model_selection, training
from mendwood.plans.inputs import raw_profiles
from mendwood.profiles import PROFILES
from mendwood.spec import Kind, TableSpec
from tests.helpers import expected_result, sorted_rows

CLASSES = ["brand", "female", "male"]
SYNTHETIC_SPEC = TableSpec(
    key=("id",),
    label="y",
    inputs={"x": Kind.NUMBER, "shop": Kind.CATEGORY, "note": Kind.TEXT},
    n_buckets=4,
)


@pytest.fixture(scope="module")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def planted(spark):
    """Return an experiment whose label is determined by a numeric feature and a non-contiguous set of categories.

    A depth-2 tree can fit the rule only if the categorical feature is unordered. MLlib tries every subset for up to seven categories.
    """
    label_expr = "CASE WHEN id % 5 < 3 THEN 'a' WHEN id % 6 IN (0, 3, 5) THEN 'b' ELSE 'c' END AS y"
    df = spark.range(6000).selectExpr(
        "id", "id % 5 AS x", "concat('s', id % 6) AS shop", "'same' AS note", label_expr
    )
    options = JobOptions(models=(TreeSettings(max_depth=2), ForestSettings()))
    return classify_table(df, replace(SYNTHETIC_SPEC, features=("x", "shop")), options)


def held_out_accuracy(predictions, label_col="gender"):
    test_rows = predictions[predictions.split_name == "test"]
    return (test_rows[label_col] == test_rows[f"predicted_{label_col}"]).mean()


def assert_valid_report(report, min_accuracy_by_kind):
    assert (
        report[[f"as_{name}" for name in CLASSES]].sum(axis=1) == report.n_rows
    ).all()
    for (kind, split_name), rows in report.groupby(["model_kind", "split_name"]):
        accuracy = (
            sum(row[f"as_{row.gender}"] for _, row in rows.iterrows())
            / rows.n_rows.sum()
        )
        assert np.allclose(rows[["accuracy", "weighted_recall"]], accuracy)
        assert split_name == "train" or accuracy >= min_accuracy_by_kind[kind]
    assert len(report) == 6 * len(min_accuracy_by_kind)


def test_tree_and_forest_learn_synthetic_rule(planted):
    assert sorted_rows(
        planted.report().select("model_kind", "split_name", "accuracy").distinct()
    ) == [
        (kind, split_name, 1.0)
        for kind in (FOREST, TREE)
        for split_name in ("test", "train")
    ]


@pytest.mark.parametrize("kind", [TREE, FOREST])
def test_save_load_round_trip_preserves_predictions(spark, planted, tmp_path, kind):
    classifier = planted.classifiers[kind]
    classifier.save(str(tmp_path))
    assert sorted_rows(
        Classifier.load(spark, str(tmp_path)).score(planted.rows)
    ) == sorted_rows(classifier.score(planted.rows))


@pytest.mark.parametrize(
    ("n_rows", "n_shops"), [(6000, 300), (24_000, 2000), (30_000, 11_000), (30, 30)]
)
def test_tree_distinguishes_all_training_categories(spark, n_rows, n_shops):
    df = spark.range(n_rows).selectExpr(
        "id", "1 AS x", f"id % {n_shops} AS shop", "'' AS note", "id % 2 AS y"
    )
    experiment = classify_table(
        df, SYNTHETIC_SPEC, JobOptions(fit_on="all", models=(TreeSettings(),))
    )
    train_shops_df = experiment.rows.where(f"NOT {IS_TEST}").select("shop").distinct()
    assert (
        experiment.classifiers[TREE].features.categories["shop"].size
        == train_shops_df.count()
    )
    # The shop determines the label, so only shops unseen in training can be misclassified.
    seen_shop_predictions_df = experiment.predictions().join(train_shops_df, "shop")
    assert sorted_rows(
        seen_shop_predictions_df.selectExpr("y = predicted_label").distinct()
    ) == [(True,)]


def test_supports_very_long_class_labels(spark):
    label_expr = "repeat('y', 1 + id % 2 * 9000) AS y"
    df = spark.range(200).selectExpr(
        "id", "id % 2 AS x", "'' AS shop", "'' AS note", label_expr
    )
    experiment = classify_table(
        df, SYNTHETIC_SPEC, JobOptions(models=(TreeSettings(),))
    )
    assert sorted_rows(
        experiment.predictions().select("id", "predicted_label")
    ) == sorted_rows(df.select("id", "y"))
    assert sorted_rows(experiment.report().select("accuracy").distinct()) == [(1.0,)]


def test_seeded_training_is_independent_of_input_partitioning(
    spark, awkward_dir, tmp_path
):
    raw_df = raw_profiles(spark, awkward_dir)
    raw_df.repartition(5).write.parquet(f"{tmp_path}/raw_profiles.parquet")
    options = replace(PARITY, models=(ForestSettings(min_rows=5, max_depth=4),))
    single_file_predictions, repartitioned_predictions = (
        sorted_rows(
            classify_table(df, PROFILES, options)
            .predictions()
            .select("row_id", "split_name", "probabilities")
        )
        for df in (raw_df, raw_profiles(spark, str(tmp_path)))
    )
    assert single_file_predictions == repartitioned_predictions


def test_tuning_breaks_ties_by_lower_depth_then_larger_leaf_size(planted):
    candidates = [
        TreeSettings(max_depth=depth, min_rows=min_rows)
        for depth, min_rows in ((3, 9), (2, 1), (2, 5), (1, 9))
    ]
    assert sorted_rows(
        tune(planted, candidates, 5600)
        .where("is_chosen")
        .select("max_depth", "min_rows")
    ) == [(2, 5)]


def test_trains_on_single_row_with_single_class(spark):
    df = create_local_dataframe(
        spark,
        [(1, 1, "s", "", "only")],
        "id int, x int, shop string, note string, y string",
    )
    predictions_df = classify_table(
        df, SYNTHETIC_SPEC, JobOptions(train_share=1.0)
    ).predictions()
    assert (
        sorted_rows(predictions_df.select("predicted_label", "confidence"))
        == [("only", 1.0)] * 2
    )


@pytest.mark.parametrize("preset", [HOLDOUT, COMPATIBLE])
def test_held_out_labels_do_not_leak_into_training(spark, awkward_dir, preset):
    raw_df = keyed_split(raw_profiles(spark, awkward_dir), ["row_id"])
    relabel_expr = (
        f"IF({IS_TEST} AND gender IN ('male', 'female'), 'brand', gender) AS gender"
    )
    options = replace(
        preset, models=(TreeSettings(), ForestSettings(min_rows=5, max_depth=4))
    )
    original_predictions, relabeled_predictions = (
        sorted_rows(
            classify_table(df, PROFILES, options)
            .predictions()
            .select("model_kind", "row_id", "probabilities")
        )
        for df in (raw_df, raw_df.selectExpr("* EXCEPT (gender)", relabel_expr))
    )
    assert original_predictions == relabeled_predictions


def test_decision_tree(spark, large_dir, tmp_path):
    predictions = training.train_decision_tree(
        spark, large_dir, str(tmp_path)
    ).toPandas()
    expected_split = expected_result(large_dir, "keyed_split").to_pandas()
    assert sorted(zip(predictions.row_id, predictions.split_name)) == sorted(
        zip(expected_split.row_id, expected_split.split_name)
    )
    assert predictions.leaf_no.nunique() <= 32
    for _, leaf_rows in predictions.groupby("leaf_no"):
        class_fractions = leaf_rows[
            leaf_rows.split_name == "train"
        ].gender.value_counts(normalize=True)
        assert np.allclose(leaf_rows.confidence, class_fractions.max()) and np.allclose(
            class_fractions[leaf_rows.predicted_gender], class_fractions.max()
        )
    assert held_out_accuracy(predictions) >= 0.52
    assert_valid_report(pd.read_parquet(tmp_path / "report"), {TREE: 0.52})


def test_random_forest(spark, large_dir, tmp_path):
    predictions = training.train_random_forest(
        spark, large_dir, str(tmp_path)
    ).toPandas()
    probabilities = predictions[[f"p_{name}" for name in CLASSES]].to_numpy()
    assert np.allclose(probabilities.sum(axis=1), 1)
    assert (
        probabilities[
            np.arange(len(probabilities)),
            predictions.predicted_gender.map(CLASSES.index),
        ]
        == probabilities.max(axis=1)
    ).all()
    assert held_out_accuracy(predictions) >= 0.62
    assert_valid_report(pd.read_parquet(tmp_path / "report"), {FOREST: 0.62})


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_exported_splits_reproduce_training_class_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    nodes = {
        node.node_no: node
        for node in training.decision_tree_nodes(spark, data_dir).collect()
    }
    features = expected_result(data_dir, "featurize_profiles").to_pandas()
    labels = (
        expected_result(data_dir, "clean_profiles")
        .to_pandas()
        .set_index("row_id")
        .gender
    )

    def check_subtree(node_no, node_labels):
        node = nodes.pop(node_no)
        assert len(node_labels) and [node[f"n_{name}"] for name in CLASSES] == [
            (node_labels == name).sum() for name in CLASSES
        ]
        if node.slot is not None:
            values = (
                features[features.slot == node.slot]
                .set_index("row_id")
                .slot_value.reindex(node_labels.index, fill_value=0)
            )
            assert (
                (node.threshold is None)
                == (node.slot == 2003)
                == (node.left_zone_indexes is not None)
            )
            left_zones = node.left_zone_indexes
            left_mask = (
                values <= node.threshold
                if left_zones is None
                else values.isin(map(int, left_zones.split(",")))
            )
            check_subtree(2 * node_no, node_labels[left_mask])
            check_subtree(2 * node_no + 1, node_labels[~left_mask])

    assert 1 < max(nodes) <= 63
    check_subtree(
        1,
        labels[
            expected_result(data_dir, "keyed_split")
            .to_pandas()
            .query("split_name == 'train'")
            .row_id
        ],
    )
    assert not nodes


def test_classify_export_end_to_end(spark, large_dir, tmp_path, capsys):
    report = training.classify_export(spark, large_dir, str(tmp_path)).toPandas()
    assert_valid_report(report, {TREE: 0.52, FOREST: 0.62})
    assert (
        report.n_rows.sum()
        == 2 * expected_result(large_dir, "load_clean_export").num_rows
    )
    assert {path.name for path in tmp_path.iterdir()} == {
        "repaired",
        "bad_records",
        "report",
    }
    stdout = capsys.readouterr().out
    assert "user_timezone|" in stdout and "features|" in stdout


def test_classify_export_parity_is_reproducible(spark, sample_dir, tmp_path):
    """The repaired files are split at sampled range boundaries, so each run reads different partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    first_report, second_report = (
        training.classify_export_parity(session, sample_dir, str(tmp_path)).toPandas()
        for _ in range(2)
    )
    assert_valid_report(first_report, {TREE: 0.42, FOREST: 0.3})
    assert sorted(first_report.itertuples(index=False)) == sorted(
        second_report.itertuples(index=False)
    )


def test_holdout_job(spark, large_dir):
    assert_valid_report(
        training.classify_profiles_holdout(spark, large_dir).toPandas(),
        {TREE: 0.52, FOREST: 0.62},
    )


def test_split_by_account(spark, sample_dir):
    report = training.classify_unseen_accounts(spark, sample_dir).toPandas()
    assert_valid_report(report, {TREE: 0.42, FOREST: 0.42})
    cleaned_rows = clean_table(
        raw_profiles(spark, sample_dir), PROFILES, keep=["account_id"]
    ).collect()
    hashes = [
        int(hashlib.md5(f"46:{row.account_id}".encode()).hexdigest()[:8], 16) % 10_000
        for row in cleaned_rows
    ]
    expected_counts = Counter(
        ("train" if split_hash < 7000 else "test", row.gender)
        for split_hash, row in zip(hashes, cleaned_rows)
    )
    assert (
        report[report.model_kind == TREE]
        .set_index(["split_name", "gender"])
        .n_rows.to_dict()
        == expected_counts
    )


def test_document_classification(spark, large_dir):
    predictions = training.classify_documents(spark, large_dir).toPandas()
    assert (
        len(predictions)
        == 2 * spark.read.parquet(f"{large_dir}/documents.parquet").count()
    )
    for _, model_predictions in predictions.groupby("model_kind"):
        assert held_out_accuracy(model_predictions, "lang") >= 0.82


def test_feature_importances(spark, large_dir):
    importances = training.forest_feature_importance(spark, large_dir).toPandas()
    importance_by_column = importances.groupby("source_column").importance.sum()
    assert (
        sorted(importances.slot) == list(range(2014))
        and importances.importance.min() >= 0
    )
    assert importance_by_column.sum() == pytest.approx(1) and importance_by_column[
        "description"
    ] >= max(0.25, importance_by_column["text"])


def test_hyperparameter_tuning(spark, large_dir):
    grid = model_selection.tune_forest(spark, large_dir).toPandas()
    hashes = expected_result(large_dir, "keyed_split").to_pandas().split_hash
    assert set(zip(grid.n_fit, grid.n_validation)) == {
        ((hashes < 5600).sum(), hashes.between(5600, 6999).sum())
    }
    assert sorted(zip(grid.max_depth, grid.min_rows)) == [
        (10, 20),
        (10, 70),
        (20, 20),
        (20, 70),
    ]
    assert grid[grid.is_chosen].validation_f1.tolist() == [grid.validation_f1.max()]
    assert (grid.test_f1.notna() == grid.is_chosen).all() and grid.test_f1.max() >= 0.62


def test_cross_validation(spark, large_dir, tmp_path):
    predictions = model_selection.cross_validate_models(
        spark, large_dir, str(tmp_path)
    ).toPandas()
    expected_split = expected_result(large_dir, "keyed_split").to_pandas()
    for kind, model_predictions in predictions.groupby("model_kind"):
        assert sorted(
            zip(model_predictions.row_id, model_predictions.fold_no)
        ) == sorted(zip(expected_split.row_id, expected_split.split_hash % 3))
        assert (
            model_predictions.gender == model_predictions.predicted_gender
        ).mean() >= {TREE: 0.52, FOREST: 0.62}[kind]
    assert len(pd.read_parquet(tmp_path / "report")) == 6


def test_feature_group_ablation(spark, large_dir):
    results = (
        model_selection.feature_group_ablation(spark, large_dir)
        .toPandas()
        .set_index("dropped_group")
    )
    n_dropped = {
        "none": 0,
        "colors": 2,
        "tweet_count": 1,
        "text": 1000,
        "description": 1000,
        "zone": 1,
        "dates": 10,
    }
    assert (2014 - results.n_slots).to_dict() == n_dropped
    assert np.allclose(results.accuracy, results.n_correct / results.n_test)
    assert results.accuracy.min() >= 0.45
    baseline_accuracy = held_out_accuracy(
        training.train_decision_tree(spark, large_dir).toPandas()
    )
    assert (
        results.accuracy["none"] == pytest.approx(baseline_accuracy)
        and results.accuracy["description"] < baseline_accuracy
    )


def test_learning_curve(spark, large_dir):
    curve = (
        model_selection.learning_curve(spark, large_dir)
        .toPandas()
        .set_index("hash_limit")
    )
    hashes = expected_result(large_dir, "keyed_split").to_pandas().split_hash
    assert curve.n_train.to_dict() == {
        limit: (hashes < limit).sum() for limit in (875, 1750, 3500, 7000)
    }
    assert set(curve.n_test) == {(hashes >= 7000).sum()}
    assert curve.test_accuracy[7000] >= max(0.62, curve.test_accuracy[875])
