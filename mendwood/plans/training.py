"""Train and evaluate decision trees and random forests on raw exports or parsed tables."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from mendwood.local import create_local_dataframe
from mendwood.operators.classifiers import (
    FOREST,
    TREE,
    Classifier,
    ForestSettings,
    TreeSettings,
)
from mendwood.operators.cleaning import clean_inputs, preview
from mendwood.operators.experiment import (
    COMPATIBLE,
    HOLDOUT,
    PARITY,
    Experiment,
    JobOptions,
    classify_table,
)
from mendwood.operators.features import FEATURES, LABEL_INDEX
from mendwood.operators.terms import count_terms
from mendwood.operators.tree_export import export_portable_nodes, export_tree_nodes
from mendwood.plans.exports import EXPORTED_PROFILES, read_export
from mendwood.plans.features import featurized_profiles
from mendwood.plans.inputs import profile_feed, raw_profiles, with_stop_words
from mendwood.profiles import EXPORT_FIELDS, PROFILES
from mendwood.sources.tables import read_table, table_path, write_table
from mendwood.spec import Kind, TableSpec
from mendwood.workspace import new_scratch_path

__all__ = [
    "classify_export",
    "classify_export_parity",
    "classify_profiles_holdout",
    "classify_unseen_accounts",
    "classify_documents",
    "train_decision_tree",
    "train_random_forest",
    "decision_tree_nodes",
    "forest_feature_importance",
    "export_forest_nodes",
    "train_and_score_feed",
]

DOCUMENTS_SPEC = TableSpec(key=("doc_id",), label="lang", inputs={"text": Kind.TEXT})

SINGLE_TREE_OPTIONS = replace(COMPATIBLE, models=(TreeSettings(),))
SINGLE_FOREST_OPTIONS = replace(COMPATIBLE, models=(ForestSettings(),))


def _classify_profiles(
    spark: SparkSession, data_dir: str, options: JobOptions
) -> Experiment:
    return classify_table(
        raw_profiles(spark, data_dir), with_stop_words(spark, data_dir), options
    )


def _write_predictions_and_report(
    experiment: Experiment, predictions: DataFrame, output_dir: str | None
) -> DataFrame:
    """Write the `predictions` and `report` tables and return the saved predictions."""
    output_dir = output_dir or new_scratch_path(predictions.sparkSession, "training")
    saved_df = write_table(predictions, f"{output_dir}/predictions")
    write_table(experiment.report(saved_df), f"{output_dir}/report")
    return saved_df


def classify_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_dir: str | None = None,
    layout: Sequence[str] = EXPORT_FIELDS,
    options: JobOptions = COMPATIBLE,
) -> DataFrame:
    """Run the full pipeline: repair and clean an export, then train and evaluate a tree and a forest.

    The result is written to `report` and has one row per model, split and true class, with its confusion counts
    and the metrics for that model and split. Also prints a preview of ten parsed and ten featurized rows. A rerun
    overwrites the output of any previous or interrupted run.
    """
    output_dir = output_dir or new_scratch_path(spark, "classify")
    parsed_df = read_export(spark, data_dir, text_dir, layout).load(
        output_dir, options.csv_escape
    )
    preview(parsed_df).show()
    experiment = classify_table(
        parsed_df, with_stop_words(spark, data_dir, EXPORTED_PROFILES), options
    )
    preview(
        experiment.vectors().select(
            *EXPORTED_PROFILES.key, "gender", LABEL_INDEX, FEATURES
        )
    ).show()
    return write_table(experiment.report(), f"{output_dir}/report")


def classify_export_parity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_dir: str | None = None,
    layout: Sequence[str] = EXPORT_FIELDS,
) -> DataFrame:
    """Run `classify_export` with legacy behavior, including known flaws, for comparison with earlier results.

    Uses backslash as the quote escape character and a seeded random split instead of a hash of the key.
    """
    return classify_export(spark, data_dir, output_dir, text_dir, layout, PARITY)


def classify_profiles_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both models on a holdout set of the parsed profiles, without data leakage.

    Dates are parsed with calendar semantics, and test rows are excluded from all fitting. The report has the
    same format as in `classify_export`.
    """
    return _classify_profiles(spark, data_dir, HOLDOUT).report()


def classify_unseen_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both models on accounts not seen during training.

    Like `classify_profiles_holdout`, but splits by account so that none appears in both train and test sets.
    """
    return _classify_profiles(
        spark, data_dir, replace(HOLDOUT, split_by=("account_id",))
    ).report()


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect document language by running the profile classification job with a different `TableSpec`.

    Returns one row per model and labelled document. The only features are the TF-IDF weights of the full text.
    """
    documents = read_table(spark, data_dir, "documents")
    predictions = classify_table(
        documents, with_stop_words(spark, data_dir, DOCUMENTS_SPEC), COMPATIBLE
    ).predictions()
    return predictions.selectExpr(
        "model_kind",
        "doc_id",
        "split_name",
        "lang",
        "predicted_label AS predicted_lang",
    )


def train_decision_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a small, interpretable decision tree of depth 5.

    The result is written to `predictions` and has the split, leaf, class and confidence of each cleaned profile.
    Confusion counts and weighted metrics for both splits are written to `report`.
    """
    experiment = _classify_profiles(spark, data_dir, SINGLE_TREE_OPTIONS)
    predictions = experiment.predictions().select(
        "model_kind",
        "row_id",
        "split_name",
        "gender",
        "leaf_no",
        "predicted_label",
        "confidence",
    )
    saved_df = _write_predictions_and_report(experiment, predictions, output_dir)
    return saved_df.drop("model_kind").withColumnRenamed(
        "predicted_label", "predicted_gender"
    )


def train_random_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a random forest of 20 deep trees, the more accurate of the two models.

    The result is written to `predictions` and has the split, class and class probabilities of each
    cleaned profile. Confusion counts and weighted metrics for both splits are written to `report`.
    """
    experiment = _classify_profiles(spark, data_dir, SINGLE_FOREST_OPTIONS)
    forest = experiment.classifiers[FOREST]
    probability_exprs = [
        f"{forest.of_class('probabilities', name)} AS p_{name}"
        for name in sorted(PROFILES.classes)
    ]
    predictions = experiment.predictions().selectExpr(
        "model_kind",
        "row_id",
        "split_name",
        "gender",
        "predicted_label",
        *probability_exprs,
    )
    saved_df = _write_predictions_and_report(experiment, predictions, output_dir)
    return saved_df.drop("model_kind").withColumnRenamed(
        "predicted_label", "predicted_gender"
    )


def decision_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of the `train_decision_tree` model.

    Each row has a node's split condition and training row counts by class. Node n has children 2n and 2n + 1,
    and rows that satisfy the condition go to the left child, 2n.
    """
    experiment = _classify_profiles(spark, data_dir, SINGLE_TREE_OPTIONS)
    tree = experiment.classifiers[TREE]
    counts = [
        f"{tree.of_class('class_counts', name)} AS n_{name}"
        for name in sorted(PROFILES.classes)
    ]
    zones = "array_join(CAST(left_indexes AS ARRAY<STRING>), ',') AS left_zone_indexes"
    return export_tree_nodes(spark, tree, experiment.features).selectExpr(
        "node_no", "slot", "threshold", zones, *counts
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of the `train_random_forest` model.

    Each row has one vector slot's share of the impurity decrease. Sum by `source_column` to compare inputs.
    """
    return (
        _classify_profiles(spark, data_dir, SINGLE_FOREST_OPTIONS)
        .classifiers[FOREST]
        .importances(spark)
    )


def export_forest_nodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, model_id: int = 1
) -> DataFrame:
    """Train the random forest and export it to the `model_catalog` and `model_nodes` tables.

    The saved-model and streaming jobs can use this format without MLlib or fitted features.
    """
    output_dir = output_dir or new_scratch_path(spark, "export")
    forest = _classify_profiles(spark, data_dir, SINGLE_FOREST_OPTIONS).classifiers[
        FOREST
    ]
    catalog_row = (
        model_id,
        f"{FOREST}_{model_id}",
        FOREST,
        forest.features.classes.listed(),
    )
    schema = "model_id bigint, model_name string, model_kind string, class_names array<string>"
    write_table(
        create_local_dataframe(spark, [catalog_row], schema),
        table_path(output_dir, "model_catalog"),
    )
    return write_table(
        export_portable_nodes(spark, forest, model_id),
        table_path(output_dir, "model_nodes"),
    )


def train_and_score_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the production random forest on all labelled profiles and score the feed with it.

    The fitted features and trees are saved together as `model`. Scoring reloads them, as a later run would,
    and overwrites the `predictions` table.
    """
    output_dir = output_dir or new_scratch_path(spark, "production")
    experiment = featurized_profiles(spark, data_dir)
    Classifier.fit(experiment.rows, experiment.features, ForestSettings()).save(
        f"{output_dir}/model"
    )
    return score_feed_with_stored_model(spark, data_dir, output_dir)


def score_feed_with_stored_model(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Score the deduplicated, scorable feed rows with the `model` in `output_dir` and write `predictions`."""
    classifier = Classifier.load(spark, f"{output_dir}/model")
    spec = classifier.features.spec
    extra_cols = ["account_id", "gender"]
    scorable_df = clean_inputs(
        profile_feed(spark, data_dir, [*extra_cols, *spec.inputs]), spec, extra_cols
    )
    predictions = classifier.score(count_terms(scorable_df, spec)).selectExpr(
        "row_id",
        "account_id",
        "gender",
        "predicted_label AS predicted_gender",
        "confidence",
    )
    return write_table(predictions, f"{output_dir}/predictions")
