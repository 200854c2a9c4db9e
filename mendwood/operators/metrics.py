"""Classification metrics.

`confusion_counts` scans the scored rows once. Everything else is derived from the small confusion matrix,
so any number of metrics, models and groups costs one aggregation. `group_by` lists the grouping columns.
"""

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendwood.functions.quoting import identifier, literal

METRICS = ("weighted_f1", "weighted_precision", "weighted_recall", "accuracy")


def confusion_counts(
    scored_df: DataFrame,
    label_column: str,
    prediction_column: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the nonzero confusion matrix cells as `group_by` plus the fixed columns `label`, `prediction` and `n_rows`."""
    label_and_prediction = F.expr(f"{identifier(label_column)} AS label"), F.expr(
        f"{identifier(prediction_column)} AS prediction"
    )
    return scored_df.groupBy(*group_by, *label_and_prediction).agg(
        F.expr("count(*) AS n_rows")
    )


def class_metrics(
    confusion_df: DataFrame,
    group_by: Sequence[str] = (),
    pivot_classes: Sequence[str] = (),
) -> DataFrame:
    """Compute counts, precision, recall and F1 for every `class` that appears as a label or a prediction.

    Ratios with a zero denominator are 0. For each name in `pivot_classes`, the column `as_<name>` counts
    the class's rows with that prediction.
    """
    # Each cell contributes twice: to the support of its label, and to the predicted count of its prediction.
    stack_sql = "stack(2, label, n_rows, 0L, prediction, 0L, n_rows) AS (class, support, n_predicted)"
    pivot_exprs = {
        name: f"sum(IF(prediction = {literal(name)}, support, 0))"
        for name in pivot_classes
    }
    counts_df = (
        confusion_df.selectExpr(*map(identifier, group_by), "prediction", stack_sql)
        .groupBy(*group_by, "class")
        .agg(
            F.expr("sum(support) AS support"),
            F.expr("sum(n_predicted) AS n_predicted"),
            F.expr("sum(IF(prediction = class, support, 0)) AS n_correct"),
            *(
                F.expr(count_sql).alias(f"as_{name}")
                for name, count_sql in pivot_exprs.items()
            ),
        )
    )
    return counts_df.selectExpr(
        "*",
        "coalesce(try_divide(n_correct, n_predicted), 0) AS class_precision",
        "coalesce(try_divide(n_correct, support), 0) AS class_recall",
        "coalesce(try_divide(2 * n_correct, support + n_predicted), 0) AS class_f1",
    )


def _weighted_metrics_sql(over_clause: str = "") -> list[str]:
    """Build SQL for `METRICS` from `class_metrics` output: aggregates, or window functions if `over_clause` is given."""
    numerators = (
        "support * class_f1",
        "support * class_precision",
        "support * class_recall",
        "n_correct",
    )
    return [
        f"sum({numerator}) {over_clause} / sum(support) {over_clause} AS {name}"
        for name, numerator in zip(METRICS, numerators)
    ]


def weighted_metrics(
    confusion_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_rows`, `n_correct` and `METRICS`, weighting each class by its support."""
    total_exprs = [
        "coalesce(sum(support), 0) AS n_rows",
        "coalesce(sum(n_correct), 0) AS n_correct",
    ]
    per_class_df = class_metrics(
        (
            confusion_df.repartition(*group_by)
            if group_by
            else confusion_df.repartition(1)
        ),
        group_by,
    )
    return per_class_df.groupBy(*group_by).agg(
        *map(F.expr, total_exprs + _weighted_metrics_sql())
    )


def classification_report(
    confusion_df: DataFrame, classes: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    """Return each group's `METRICS` and confusion matrix, with a row per `label` and an `as_<class>` column per class."""
    group_keys = [identifier(name) for name in group_by]
    per_label_df = class_metrics(
        confusion_df.repartition(*group_by), group_by, classes
    ).filter("support > 0")
    return per_label_df.selectExpr(
        *group_keys,
        "class AS label",
        "support AS n_rows",
        *(identifier(f"as_{name}") for name in classes),
        *_weighted_metrics_sql(f"OVER (PARTITION BY {', '.join(group_keys)})"),
    ).sortWithinPartitions(*group_keys, "label")


def bootstrap_intervals(
    confusion_df: DataFrame,
    group_by: Sequence[str],
    metrics: Sequence[str] = METRICS,
    confidence_level: float = 0.95,
    n_resamples: int = 2000,
) -> DataFrame:
    """Compute `n_rows`, the point `estimate` and a percentile bootstrap confidence interval per group and `metric`.

    Resampling rows with replacement affects a metric only through the confusion counts, which are
    multinomial. Sampling those counts directly gives the same distribution without rescanning the rows.
    """
    group_keys = list(group_by)

    def resample(group_cells: pa.Table) -> pa.Table:
        sorted_cells = group_cells.sort_by(
            [("label", "ascending"), ("prediction", "ascending")]
        )
        counts = sorted_cells["n_rows"].to_numpy()
        rng = np.random.default_rng(zlib.crc32(counts.tobytes()))
        sampled_counts = np.vstack(
            [counts, rng.multinomial(counts.sum(), counts / counts.sum(), n_resamples)]
        )
        resample_indices, cell_indices = np.nonzero(sampled_counts)
        sampled_cells = sorted_cells.select([*group_keys, "label", "prediction"]).take(
            cell_indices
        )
        return sampled_cells.append_column(
            "n_rows", [sampled_counts[resample_indices, cell_indices]]
        ).append_column("resample_no", [resample_indices])

    # Resample 0 holds the observed counts.
    schema = confusion_df.select(
        *group_by, "label", "prediction", "n_rows", F.expr("0L AS resample_no")
    ).schema
    scores_df = weighted_metrics(
        confusion_df.groupBy(*group_by).applyInArrow(resample, schema),
        [*group_by, "resample_no"],
    )
    tail_probability = (1 - confidence_level) / 2
    return (
        scores_df.unpivot(
            [*group_by, "n_rows", "resample_no"], list(metrics), "metric", "score"
        )
        .groupBy(*group_by, "metric", "n_rows")
        .agg(
            F.expr("max(score) FILTER (WHERE resample_no = 0) AS estimate"),
            F.expr(
                f"percentile(score, {tail_probability}) FILTER (WHERE resample_no > 0) AS lower_bound"
            ),
            F.expr(
                f"percentile(score, {1 - tail_probability}) FILTER (WHERE resample_no > 0) AS upper_bound"
            ),
        )
    )
