"""Jobs that evaluate models using the `prediction_log` table.

Logged predictions are deduplicated. Metrics exclude rows with a null label or prediction.
"""

from pyspark.sql import DataFrame, SparkSession

from mendwood.local import broadcast_if_small
from mendwood.operators import metrics, predictions
from mendwood.operators.cleaning import fill_category
from mendwood.operators.predictions import CONFIDENCE, HAS_CONFIDENCE
from mendwood.operators.splitting import IS_TEST
from mendwood.plans.inputs import raw_profiles
from mendwood.sources.tables import read_table
from mendwood.workspace import checkpoint

__all__ = [
    "decode_predictions",
    "confusion_matrix",
    "class_metrics",
    "model_report",
    "overfitting_report",
    "model_agreement",
    "metrics_by_time_zone",
    "account_majority_vote",
    "confidence_calibration",
    "confident_errors",
    "bootstrap_metric_intervals",
]

ERRORS_PER_CLASS = 20

_INDEX_COLUMNS = ("label_index", "predicted_index")
_MODEL_SPLIT_KEY = ("model_id", "split_name")
_IS_EVALUATED = "label_index IS NOT NULL AND predicted_index IS NOT NULL"
_IS_EVALUATED_TEST = f"{IS_TEST} AND {_IS_EVALUATED}"


def _read_distinct_predictions(
    spark: SparkSession, data_dir: str, condition: str, *values: str
) -> DataFrame:
    """Read the IDs and `values` of predictions matching `condition`, deduplicated.

    Rows with the same IDs are duplicates, so it is safe to filter and project before the deduplication shuffle.
    """
    log_df = read_table(spark, data_dir, "prediction_log")
    return log_df.filter(condition).selectExpr("model_id", "row_id", *values).distinct()


def _confusion_counts_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(
        _read_distinct_predictions(
            spark, data_dir, _IS_EVALUATED, "split_name", *_INDEX_COLUMNS
        ),
        *_INDEX_COLUMNS,
        _MODEL_SPLIT_KEY,
    )


def _test_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(
        _read_distinct_predictions(
            spark, data_dir, _IS_EVALUATED_TEST, *_INDEX_COLUMNS
        ),
        *_INDEX_COLUMNS,
        ["model_id"],
    )


def _with_predicted_gender(rows: DataFrame, data_dir: str) -> DataFrame:
    catalog_df = read_table(rows.sparkSession, data_dir, "model_catalog")
    return predictions.decode_labels(
        rows, catalog_df, {"predicted_index": "predicted_gender"}
    )


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode logged class indexes to class names, returning one row per prediction.

    Class indexes differ between models, so decoding uses each model's catalog entry. Unknown indexes decode to
    null.
    """
    predictions_df = _read_distinct_predictions(
        spark, data_dir, "true", "split_name", *_INDEX_COLUMNS
    )
    column_mapping = {"label_index": "gender", "predicted_index": "predicted_gender"}
    return predictions.decode_labels(
        predictions_df, read_table(spark, data_dir, "model_catalog"), column_mapping
    ).drop(*_INDEX_COLUMNS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix on its test set.

    Returns one row per observed combination of model, label and prediction.
    """
    counts_df = _test_confusion_counts(spark, data_dir).toDF(
        "model_id", *_INDEX_COLUMNS, "n_rows"
    )
    return _with_predicted_gender(counts_df, data_dir).select(
        "model_id", *_INDEX_COLUMNS, "predicted_gender", "n_rows"
    )


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for each model's training and test sets.

    Unlike averaged metrics, these reveal classes that are never predicted.
    """
    return metrics.class_metrics(
        _confusion_counts_by_split(spark, data_dir), _MODEL_SPLIT_KEY
    ).withColumnRenamed("class", "class_index")


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary metrics for each model's training and test sets.

    F1, precision and recall are averaged across classes, weighted by support.
    """
    return metrics.weighted_metrics(
        _confusion_counts_by_split(spark, data_dir), _MODEL_SPLIT_KEY
    ).drop("n_correct")


def overfitting_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by test F1 and compare it with their training F1.

    `baseline_accuracy` is the accuracy of always predicting the training set's majority class.
    """
    model_names_df = read_table(spark, data_dir, "model_catalog").select(
        "model_id", "model_name"
    )
    ranked_df = predictions.rank_models(_confusion_counts_by_split(spark, data_dir))
    return ranked_df.join(model_names_df, "model_id", "left").select(
        *model_names_df.columns, *ranked_df.drop("model_id").columns
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise agreement to show whether models make the same errors or complement each other.

    Returns one row per model pair with shared test rows. Predictions are compared by class name.
    """
    decoded_df = _with_predicted_gender(
        _read_distinct_predictions(
            spark, data_dir, _IS_EVALUATED_TEST, *_INDEX_COLUMNS
        ),
        data_dir,
    )
    return predictions.pairwise_agreement(decoded_df, "predicted_gender")


def metrics_by_time_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test accuracy and F1 by profile time zone to find regions where it underperforms.

    Predictions without a matching profile are excluded.
    """
    group_columns = ["model_id", "user_timezone"]
    timezones_df = raw_profiles(spark, data_dir).select("row_id", "user_timezone")
    joined_df = _read_distinct_predictions(
        spark, data_dir, _IS_EVALUATED_TEST, *_INDEX_COLUMNS
    ).join(fill_category(timezones_df, ["user_timezone"]), "row_id")
    metrics_df = metrics.weighted_metrics(
        metrics.confusion_counts(joined_df, *_INDEX_COLUMNS, group_columns),
        group_columns,
    )
    return metrics_df.select(*group_columns, "n_rows", "accuracy", "weighted_f1")


def account_majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one class per model and account by majority vote over the predictions for the account's posts.

    Ties resolve to the lowest class index. `vote_share` is the fraction of votes for the selected class.
    """
    accounts_df = raw_profiles(spark, data_dir).select("row_id", "account_id")
    votes_df = _read_distinct_predictions(
        spark, data_dir, "predicted_index IS NOT NULL", "predicted_index"
    ).join(accounts_df, "row_id")
    majority_df = _with_predicted_gender(
        predictions.majority_vote(votes_df, "account_id"), data_dir
    )
    return majority_df.select(
        "model_id",
        "account_id",
        "predicted_index",
        "predicted_gender",
        "n_votes",
        "vote_share",
    )


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's calibration on its test set using ten confidence bins.

    `accuracy_from_here` is the cumulative accuracy of predictions in that bin and all higher bins.
    """
    test_df = _read_distinct_predictions(
        spark,
        data_dir,
        f"{_IS_EVALUATED_TEST} AND {HAS_CONFIDENCE}",
        *_INDEX_COLUMNS,
        f"{CONFIDENCE} AS confidence",
    )
    return predictions.compute_calibration(test_df)


def confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-confidence test misclassifications, with their texts, for manual review.

    These rows are often mislabelled. Returns the top `ERRORS_PER_CLASS` per model and true class.
    """
    error_condition = (
        f"{_IS_EVALUATED_TEST} AND label_index <> predicted_index AND {HAS_CONFIDENCE}"
    )
    errors_df = _read_distinct_predictions(
        spark, data_dir, error_condition, *_INDEX_COLUMNS, f"{CONFIDENCE} AS confidence"
    )
    top_errors_df = checkpoint(
        predictions.top_n_by_confidence(errors_df, ERRORS_PER_CLASS)
    ).withColumnRenamed("rank", "error_rank")
    # A left outer join cannot broadcast its small left side. Prefilter with a broadcast semi join to avoid shuffling all texts.
    error_ids_df = broadcast_if_small(top_errors_df.select("row_id"))
    texts_df = raw_profiles(spark, data_dir).join(error_ids_df, "row_id", "left_semi")
    return top_errors_df.join(texts_df, "row_id", "left").select(
        "model_id",
        "label_index",
        "error_rank",
        "row_id",
        "predicted_index",
        "confidence",
        "text",
        "description",
    )


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bootstrap confidence intervals for each model's test accuracy and F1.

    The intervals cover 95% of the resamples and are deterministic across runs.
    """
    return metrics.bootstrap_intervals(
        _test_confusion_counts(spark, data_dir),
        ["model_id"],
        ["accuracy", "weighted_f1"],
    )
