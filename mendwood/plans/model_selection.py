"""Model selection jobs: hyperparameter tuning, cross-validation, feature ablation and learning curves."""

from pyspark.sql import DataFrame, SparkSession

from mendwood.operators import model_selection
from mendwood.operators.classifiers import ForestSettings, TreeSettings
from mendwood.operators.experiment import HOLDOUT, prepare_training_data
from mendwood.operators.metrics import confusion_counts, weighted_metrics
from mendwood.plans.features import featurized_profiles
from mendwood.plans.inputs import raw_profiles, with_stop_words
from mendwood.sources.tables import write_table
from mendwood.workspace import new_scratch_path

__all__ = [
    "tune_forest",
    "cross_validate_models",
    "feature_group_ablation",
    "learning_curve",
]

N_FOLDS = 3
FOREST_GRID = tuple(
    ForestSettings(max_depth=depth, min_rows=min_rows)
    for depth in (10, 20)
    for min_rows in (20, 70)
)
# Training rows have hashes below 7,000. Use 80% of them for fitting and the rest for validation.
FIT_HASH_LIMIT = 5600
# Sample 12.5%, 25%, 50% and 100% of the training rows.
SAMPLE_HASH_LIMITS = (875, 1750, 3500, 7000)

INPUT_GROUPS = {
    "none": (),
    "colors": ("link_color", "sidebar_color"),
    "tweet_count": ("tweet_count",),
    "text": ("text",),
    "description": ("description",),
    "zone": ("user_timezone",),
    "dates": ("created", "tweet_created"),
}


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a small grid search over the forest's maximum depth and minimum leaf size.

    Returns one row per configuration, validated on 20% of the training rows. Only the best configuration is
    refitted and evaluated on the test set, so its `test_f1` is unbiased.
    """
    return model_selection.tune(
        featurized_profiles(spark, data_dir, HOLDOUT), FOREST_GRID, FIT_HASH_LIMIT
    )


def cross_validate_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate out-of-fold tree and forest predictions for every cleaned profile.

    Features and models are refitted for each fold. Writes the result to `predictions`, and metrics per
    model and fold to `report`.
    """
    output_dir = output_dir or new_scratch_path(spark, "cross-validation")
    spec = with_stop_words(spark, data_dir)
    prepared_df = prepare_training_data(raw_profiles(spark, data_dir), spec)
    scored_df = model_selection.cross_validate(
        prepared_df, spec, [ForestSettings(), TreeSettings()], N_FOLDS
    )
    predictions_df = write_table(
        scored_df.selectExpr(
            "model_kind",
            "row_id",
            "fold_no",
            "gender",
            "predicted_label AS predicted_gender",
        ),
        f"{output_dir}/predictions",
    )
    group_columns = ["model_kind", "fold_no"]
    report_df = weighted_metrics(
        confusion_counts(predictions_df, "gender", "predicted_gender", group_columns),
        group_columns,
    )
    write_table(report_df, f"{output_dir}/report")
    return predictions_df


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in the tree's test accuracy when each feature group is removed.

    Returns one row per group; `none` is the baseline with all features.
    """
    return model_selection.ablate(
        featurized_profiles(spark, data_dir), INPUT_GROUPS, TreeSettings()
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a learning curve by training the forest on nested samples of increasing size.

    All models share one test set. If accuracy is still rising at the largest sample, more labelled data may help.
    """
    return model_selection.learning_curve(
        featurized_profiles(spark, data_dir), SAMPLE_HASH_LIMITS, ForestSettings()
    )
