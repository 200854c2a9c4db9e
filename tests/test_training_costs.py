"""Training jobs avoid operations that scale poorly on large tables."""

from unittest.mock import patch

import pytest
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier

from mendwood.operators.classifiers import (
    SCORING_TASKS_PER_CORE,
    TREE,
    Classifier,
    TreeSettings,
    examples_of,
)
from mendwood.operators.dictionary import CategoryDictionary
from mendwood.operators.experiment import JobOptions, classify_table, featurize_table
from mendwood.operators.features import FeatureModel
from mendwood.operators.model_selection import learning_curve
from mendwood.operators.splitting import IS_TRAIN
from mendwood.plans import model_selection, training
from mendwood.spec import Kind, TableSpec

JOBS = [
    model_selection.learning_curve,
    training.train_and_score_feed,
    training.classify_unseen_accounts,
    training.train_random_forest,
    training.classify_profiles_holdout,
    training.forest_feature_importance,
    training.export_forest_nodes,
]


def test_scoring_task_count_is_capped_regardless_of_input_partitions(spark):
    max_tasks = SCORING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    df = spark.range(200, numPartitions=max_tasks + 3).selectExpr(
        "id % 2 AS x", "id % 2 AS y"
    )
    experiment = classify_table(
        df, TableSpec("y", {"x": Kind.NUMBER}), JobOptions(models=(TreeSettings(),))
    )
    scored_df = experiment.classifiers[TREE].score(experiment.rows)
    assert scored_df.rdd.getNumPartitions() <= max_tasks
    assert scored_df.filter("predicted_label = y").count() == 200


@pytest.mark.parametrize("job", JOBS)
def test_jobs_avoid_dense_binning(spark, awkward_dir, monkeypatch, job):
    for estimator_cls in (DecisionTreeClassifier, RandomForestClassifier):
        monkeypatch.setattr(
            estimator_cls,
            "fit",
            lambda *_: pytest.fail("The rows were binned densely."),
        )
    assert job(spark, awkward_dir).count() > 0


def test_ablation_indexes_training_data_once(spark, awkward_dir):
    with patch.object(
        FeatureModel,
        "for_learning",
        autospec=True,
        side_effect=FeatureModel.for_learning,
    ) as for_learning_spy:
        assert model_selection.feature_group_ablation(spark, awkward_dir).count() == 7
    assert for_learning_spy.call_count == 1


def test_learning_curve_scores_train_and_test_splits_in_one_job(spark):
    df = spark.range(200).selectExpr("id", "id % 2 AS x", "id % 2 AS y")
    experiment = featurize_table(df, TableSpec("y", {"x": Kind.NUMBER}, key=("id",)))
    n_train = experiment.rows.filter("split_hash < 7000").count()
    with patch.object(
        Classifier, "score", autospec=True, side_effect=Classifier.score
    ) as score_spy:
        curve = (
            learning_curve(experiment, [0, 7000], TreeSettings())
            .orderBy("hash_limit")
            .collect()
        )
    assert curve == [
        (0, 0, 200 - n_train, None, None),
        (7000, n_train, 200 - n_train, 1.0, 1.0),
    ]
    assert score_spy.call_count == 2


def test_category_dictionaries_are_fitted_once_on_training_data(spark):
    df = spark.range(200).selectExpr("id", "id % 70 AS shop", "id % 2 AS y")
    spec = TableSpec("y", {"shop": Kind.CATEGORY}, key=("id",))
    with patch.object(
        CategoryDictionary, "fit", wraps=CategoryDictionary.fit
    ) as fit_spy:
        experiment = classify_table(
            df, spec, JobOptions(models=(TreeSettings(max_depth=1),))
        )
    assert sorted(call.args[1] for call in fit_spy.call_args_list) == ["shop", "y"]
    reused_features = experiment.classifiers[TREE].features
    refitted_features = experiment.features.for_learning(
        experiment.rows.filter(IS_TRAIN)
    )
    assert (reused_features.n_examples, reused_features.classes.values) == (
        refitted_features.n_examples,
        refitted_features.classes.values,
    )
    assert (
        reused_features.categories["shop"].values
        == refitted_features.categories["shop"].values
    )


def test_held_out_vectors_are_materialized_once_and_only_for_scoring(spark):
    df = spark.range(200).selectExpr("id", "id % 2 AS x", "id % 2 AS y")
    spec = TableSpec("y", {"x": Kind.NUMBER}, key=("id",))
    options = JobOptions(models=(TreeSettings(),))
    with patch(
        "mendwood.operators.experiment.examples_of", wraps=examples_of
    ) as examples_spy:
        experiment = classify_table(df, spec, options)
        n_train = experiment.rows.filter(IS_TRAIN).count()
        assert [call.args[0].count() for call in examples_spy.call_args_list] == [
            n_train
        ]
        for _ in range(2):
            assert experiment.predictions().filter("predicted_label = y").count() == 200
        assert [call.args[0].count() for call in examples_spy.call_args_list] == [
            n_train,
            200 - n_train,
        ]
