"""Analysis of logged predictions.

Input rows have `model_id`, `row_id`, `split_name`, `label_index`, `predicted_index` and `probability`,
or the subset that an operator uses, and must not contain duplicate predictions. The catalog has one row
per `model_id`, with its `class_names`.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendwood.operators.metrics import class_metrics
from mendwood.operators.splitting import IS_TEST, IS_TRAIN

F1_TIE_TOLERANCE = 1e-9

# The probability of the predicted class, and a check that it is a valid probability.
CONFIDENCE = "get(probability, predicted_index)"
HAS_CONFIDENCE = f"{CONFIDENCE} BETWEEN 0 AND 1"


def decode_labels(
    predictions_df: DataFrame, catalog_df: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Add a class name column for each index column in `column_mapping`; null if the row's model has no such class."""
    joined_df = predictions_df.join(
        catalog_df.select("model_id", "class_names"), "model_id", "left"
    )
    decoded_columns = {
        output_column: F.expr(f"get(class_names, {index_column})")
        for index_column, output_column in column_mapping.items()
    }
    return joined_df.withColumns(decoded_columns).drop("class_names")


def rank_models(confusion_df: DataFrame) -> DataFrame:
    """Compute train and test F1, a baseline and `test_rank` from confusion counts by `model_id` and `split_name`.

    The baseline is the test accuracy of always predicting the majority class of the training set.
    """
    split_filters = {"train": IS_TRAIN, "test": IS_TEST}
    per_class_df = (
        class_metrics(confusion_df.repartition("model_id"), ["model_id", "split_name"])
        .groupBy("model_id", "class")
        .agg(
            *(
                F.expr(f"sum(IF({condition}, support, 0)) AS n_{split}")
                for split, condition in split_filters.items()
            ),
            *(
                F.expr(f"sum(IF({condition}, class_f1, 0)) AS f1_{split}")
                for split, condition in split_filters.items()
            ),
        )
    )
    baseline_sql = "try_divide(min_by(n_test, struct(-n_train, class)) FILTER (WHERE n_train > 0), sum(n_test))"
    per_model_df = per_class_df.groupBy("model_id").agg(
        *(
            F.expr(
                f"try_divide(sum(n_{split} * f1_{split}), sum(n_{split})) AS {split}_f1"
            )
            for split in split_filters
        ),
        F.expr(f"{baseline_sql} AS baseline_accuracy"),
    )
    # The unpartitioned windows only process one row per model.
    n_worse_or_tied_sql = f"count(*) OVER (ORDER BY test_f1 RANGE BETWEEN UNBOUNDED PRECEDING AND {F1_TIE_TOLERANCE} FOLLOWING)"
    return per_model_df.filter("test_f1 IS NOT NULL").selectExpr(
        "model_id",
        "train_f1",
        "test_f1",
        "try_divide(test_f1, train_f1) AS f1_retained",
        "baseline_accuracy",
        f"CAST(1 + count(*) OVER () - {n_worse_or_tied_sql} AS INT) AS test_rank",
    )


def pairwise_agreement(
    predictions_df: DataFrame, predicted_label_sql: str
) -> DataFrame:
    """For each pair of models, count the shared rows where they agree and where both, one or neither is correct.

    A row has at most one prediction per model. Rows with identical predictions are aggregated first, so
    only the few distinct combinations are exploded into model pairs.
    """
    prediction_sql = f"struct(model_id, {predicted_label_sql} AS name, label_index = predicted_index AS is_right)"
    combinations_df = (
        predictions_df.groupBy("row_id")
        .agg(F.expr(f"sort_array(collect_list({prediction_sql})) AS verdicts"))
        .filter("size(verdicts) > 1")
        .groupBy("verdicts")
        .agg(F.expr("count(*) AS n"))
    )
    pairs_df = combinations_df.selectExpr(
        "*", "posexplode(verdicts) AS (place, a)"
    ).selectExpr("n", "a", "explode(slice(verdicts, place + 2, size(verdicts))) AS b")
    conditions = {
        "n_rows": "true",
        "n_agree": "a.name = b.name",
        "n_both_right": "a.is_right AND b.is_right",
        "n_only_a": "a.is_right AND NOT b.is_right",
        "n_only_b": "b.is_right AND NOT a.is_right",
        "n_both_wrong": "NOT a.is_right AND NOT b.is_right",
    }
    return pairs_df.groupBy(
        F.expr("a.model_id AS model_a"), F.expr("b.model_id AS model_b")
    ).agg(
        *(
            F.expr(f"sum(IF({condition}, n, 0)) AS {name}")
            for name, condition in conditions.items()
        )
    )


def majority_vote(predictions_df: DataFrame, group_column: str) -> DataFrame:
    """Return the most frequent `predicted_index` (lowest on ties) and its `vote_share` per model and `group_column`."""
    vote_counts_df = predictions_df.groupBy(
        "model_id", group_column, "predicted_index"
    ).agg(F.expr("count(*) AS n"))
    return vote_counts_df.groupBy("model_id", group_column).agg(
        F.expr(
            "min_by(predicted_index, struct(-n, predicted_index)) AS predicted_index"
        ),
        F.expr("sum(n) AS n_votes"),
        F.expr("max(n) / sum(n) AS vote_share"),
    )


def compute_calibration(predictions_df: DataFrame, n_bins: int = 10) -> DataFrame:
    """For each model and `confidence` bin, compute mean confidence, accuracy, and cumulative accuracy from that bin up."""
    bin_expr = F.expr(
        f"CAST(least(floor(confidence * {n_bins}), {n_bins - 1}) AS INT) AS bin_no"
    )
    bins_df = predictions_df.groupBy("model_id", bin_expr).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("avg(confidence) AS mean_confidence"),
        F.expr("count_if(label_index = predicted_index) AS n_correct"),
    )
    cumulative_window = "OVER (PARTITION BY model_id ORDER BY bin_no DESC)"
    return bins_df.selectExpr(
        "* EXCEPT (n_correct)",
        "n_correct / n_rows AS accuracy",
        f"sum(n_correct) {cumulative_window} / sum(n_rows) {cumulative_window} AS accuracy_from_here",
    )


def top_n_by_confidence(predictions_df: DataFrame, n_rows: int) -> DataFrame:
    """Return the top `n_rows` rows by `confidence` for each model and true class, with their `rank`.

    Spark applies the `row_number` limit in every task before the shuffle, so no task receives an entire class.
    """
    rank_sql = "row_number() OVER (PARTITION BY model_id, label_index ORDER BY confidence DESC, row_id)"
    return predictions_df.selectExpr("*", f"{rank_sql} AS rank").filter(
        f"rank <= {n_rows}"
    )
