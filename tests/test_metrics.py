import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from mendwood.local import create_local_dataframe
from mendwood.operators import metrics, predictions
from mendwood.plans import evaluation
from tests.helpers import expected_result, explain_plan, sorted_rows


def weighted_f1(labels, predicted):
    masks = [(labels == label, predicted == label) for label in np.unique(labels)]
    return sum(
        y_true.mean() * 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum())
        for y_true, y_pred in masks
    )


def test_weighted_metrics_when_class_is_never_predicted(spark):
    confusion_rows = [(0, 0, 3), (0, 1, 1), (1, 0, 2), (1, 1, 2), (2, 0, 1), (2, 1, 1)]
    metrics_df = metrics.weighted_metrics(
        create_local_dataframe(
            spark, confusion_rows, "label int, prediction int, n_rows bigint"
        )
    )
    assert tuple(metrics_df.first()) == pytest.approx((10, 5, 0.44, 0.40, 0.50, 0.50))


def test_metrics_match_mllib_evaluator(spark):
    pairs = np.random.default_rng(0).choice(
        [0.0, 0.0, 1.0, 2.0, 3.0], size=(500, 2)
    ).tolist() + [[1.0, 9.0]]
    scored_df = create_local_dataframe(spark, pairs, "label double, prediction double")
    actual = metrics.weighted_metrics(
        metrics.confusion_counts(scored_df, "label", "prediction")
    ).first()
    for metric, mllib_metric in zip(
        metrics.METRICS, ("f1", "weightedPrecision", "weightedRecall", "accuracy")
    ):
        assert actual[metric] == pytest.approx(
            MulticlassClassificationEvaluator(metricName=mllib_metric).evaluate(
                scored_df
            )
        )


def test_models_with_nearly_equal_scores_share_a_rank(spark):
    correct_incorrect_counts = {
        1: (9, 1),
        2: (10**12, 10**12),
        3: (10**12 + 1, 10**12),
        4: (1, 9),
    }
    confusion_rows = [
        (m, "test", 0, *cell)
        for m, counts in correct_incorrect_counts.items()
        for cell in enumerate(counts)
    ]
    df = create_local_dataframe(
        spark,
        confusion_rows,
        "model_id int, split_name string, label int, prediction int, n_rows bigint",
    )
    assert sorted_rows(predictions.rank_models(df).select("model_id", "test_rank")) == [
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 4),
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_bootstrap_intervals_match_row_level_resampling(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    intervals = evaluation.bootstrap_metric_intervals(spark, data_dir).collect()
    assert sorted(intervals) == sorted(
        evaluation.bootstrap_metric_intervals(spark, data_dir).collect()
    )

    test_pdf = (
        expected_result(data_dir, "evaluated_predictions")
        .to_pandas()
        .query("split_name == 'test'")
    )
    assert len(intervals) == 2 * test_pdf.model_id.nunique()
    scorers = {
        "accuracy": lambda labels, predicted: np.mean(labels == predicted),
        "weighted_f1": weighted_f1,
    }
    rng = np.random.default_rng(1)
    for row in intervals:
        pairs = test_pdf[test_pdf.model_id == row.model_id][
            ["label_index", "predicted_index"]
        ].to_numpy()
        scores = [
            scorers[row.metric](*rng.choice(pairs, len(pairs)).T) for _ in range(3000)
        ]
        assert (row.n_rows, row.estimate) == (
            len(pairs),
            pytest.approx(scorers[row.metric](*pairs.T)),
        )
        expected_bounds = pytest.approx(
            np.percentile(scores, [2.5, 97.5]), abs=np.std(scores) / 2 + 2 / len(pairs)
        )
        assert [row.lower_bound, row.upper_bound] == expected_bounds


def test_top_n_by_confidence_applies_limit_before_shuffle(spark, sample_dir):
    log_df = spark.read.parquet(f"{sample_dir}/prediction_log.parquet").selectExpr(
        "*", "probability[0] AS confidence"
    )
    plan = explain_plan(predictions.top_n_by_confidence(log_df, 20), "simple")
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_confident_errors_uses_broadcast_semi_join(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "BroadcastHashJoin LeftSemi" in explain_plan(
        evaluation.confident_errors(session, sample_dir)
    )
