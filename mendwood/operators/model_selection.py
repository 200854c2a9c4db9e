"""Hyperparameter tuning, cross-validation, feature ablation and learning curves.

Inputs are checkpointed rows with a `split_hash`. Samples are ranges of that hash and folds are its remainders,
so both are deterministic and only require a filter. Independent fits run concurrently.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, Row

from mendwood.functions.quoting import literal
from mendwood.local import collect_at_most, create_local_dataframe
from mendwood.operators.classifiers import Classifier, TreeSettings, examples_of
from mendwood.operators.experiment import Experiment, union_all
from mendwood.operators.features import LABEL_INDEX, FeatureModel
from mendwood.operators.metrics import confusion_counts, weighted_metrics
from mendwood.operators.splitting import IS_TEST, IS_TRAIN, TEST, TRAIN
from mendwood.parallel import map_concurrently
from mendwood.spec import TableSpec


def evaluate(classifier: Classifier, df: DataFrame) -> Row:
    """Return the classifier's `weighted_metrics` on rows with term counts. The metrics are null if `df` is empty."""
    confusion_df = confusion_counts(
        classifier.score(df), classifier.features.spec.label, "predicted_label"
    )
    return weighted_metrics(confusion_df).first()


def tune(
    experiment: Experiment, candidates: Sequence[TreeSettings], fit_hash_limit: int
) -> DataFrame:
    """Select the best of `candidates` by validation F1, then refit it and evaluate only that model on the test set.

    Training rows with a hash below `fit_hash_limit` are used for fitting and the rest for validation. Ties go
    to the simpler model: smaller `max_depth` first, then larger `min_rows`.
    """
    spark = experiment.rows.sparkSession
    train_df = experiment.rows.filter(IS_TRAIN)
    fit_df = train_df.filter(f"split_hash < {fit_hash_limit}")
    validation_df = train_df.filter(f"split_hash >= {fit_hash_limit}")
    feature_model = experiment.features.for_learning(fit_df)
    classifiers = Classifier.fit_each(
        examples_of(fit_df, feature_model), feature_model, candidates
    )
    scores = dict(
        zip(
            candidates,
            map_concurrently(
                spark, lambda model: evaluate(model, validation_df), classifiers
            ),
        )
    )
    best = max(
        scores,
        key=lambda settings: (
            scores[settings].weighted_f1 or 0,
            -settings.max_depth,
            settings.min_rows,
        ),
    )
    test_f1 = evaluate(
        Classifier.fit(train_df, experiment.features, best),
        experiment.rows.filter(IS_TEST),
    ).weighted_f1
    n_fit = fit_df.count()
    return create_local_dataframe(
        spark,
        [
            (
                s.max_depth,
                s.min_rows,
                n_fit,
                score.n_rows,
                score.weighted_f1,
                s is best,
                test_f1 if s is best else None,
            )
            for s, score in scores.items()
        ],
        """max_depth int, min_rows int, n_fit bigint, n_validation bigint, validation_f1 double,
           is_chosen boolean, test_f1 double""",
    )


def cross_validate(
    df: DataFrame, spec: TableSpec, model_settings: Sequence[TreeSettings], n_folds: int
) -> DataFrame:
    """Return each row's `fold_no` and prediction per `model_kind`, with features and models fitted on the other folds."""
    spark = df.sparkSession
    folds_df = df.selectExpr("*", f"split_hash % {n_folds} AS fold_no")

    def predict_out_of_fold(fold: int) -> DataFrame:
        train_df = folds_df.filter(f"fold_no <> {fold}")
        feature_model = FeatureModel.fit(train_df, spec).for_learning(
            train_df, is_fitted_on=True
        )
        examples_df = examples_of(folds_df, feature_model)
        fit_df = examples_df.filter(f"fold_no <> {fold}")
        holdout_df = examples_df.filter(f"fold_no = {fold}").drop(LABEL_INDEX)
        classifiers = {
            settings.kind: Classifier.fit_examples(fit_df, feature_model, settings)
            for settings in model_settings
        }
        scored_by_kind = {
            kind: classifier.score_examples(holdout_df)
            for kind, classifier in classifiers.items()
        }
        return union_all(
            scored_df.selectExpr(f"{literal(kind)} AS model_kind", "*")
            for kind, scored_df in scored_by_kind.items()
        )

    return union_all(map_concurrently(spark, predict_out_of_fold, range(n_folds)))


def ablate(
    experiment: Experiment,
    column_groups: Mapping[str, Collection[str]],
    settings: TreeSettings,
) -> DataFrame:
    """Refit the model without each named group of input columns in turn and return the test metrics."""
    spark = experiment.rows.sparkSession
    train_df = experiment.rows.filter(IS_TRAIN)
    test_df = experiment.rows.filter(IS_TEST)
    n_train = train_df.count()
    full_feature_model = experiment.features.for_learning(train_df)

    def evaluate_without_group(group: str) -> tuple:
        feature_model = full_feature_model.without(column_groups[group])
        score = evaluate(
            Classifier.fit_examples(
                examples_of(train_df, feature_model), feature_model, settings
            ),
            test_df,
        )
        return (
            group,
            feature_model.spec.n_slots,
            n_train,
            score.n_rows,
            score.n_correct,
            score.accuracy,
            score.weighted_f1,
        )

    return create_local_dataframe(
        spark,
        map_concurrently(spark, evaluate_without_group, column_groups),
        """dropped_group string, n_slots int, n_train bigint, n_test bigint, n_correct bigint,
           accuracy double, weighted_f1 double""",
    )


def learning_curve(
    experiment: Experiment, hash_limits: Sequence[int], settings: TreeSettings
) -> DataFrame:
    """Compute train and test accuracy for models fitted on nested samples: the training rows below each hash limit."""
    spark = experiment.rows.sparkSession
    label_column = experiment.features.spec.label
    group_by = ["split_name"]

    def fit_and_evaluate(hash_limit: int) -> tuple:
        sample_filter = f"{IS_TRAIN} AND split_hash < {hash_limit}"
        classifier = Classifier.fit(
            experiment.rows.filter(sample_filter), experiment.features, settings
        )
        # Score both splits in one job to halve the number of scans and model deserializations.
        scored_df = classifier.score(
            experiment.rows.filter(f"({sample_filter}) OR {IS_TEST}")
        )
        scores_df = weighted_metrics(
            confusion_counts(scored_df, label_column, "predicted_label", group_by),
            group_by,
        )
        scores_by_split = {
            score.split_name: score for score in collect_at_most(scores_df, 2, "sides")
        }
        train_score, test_score = (
            scores_by_split.get(split, Row(n_rows=0, accuracy=None))
            for split in (TRAIN, TEST)
        )
        return (
            hash_limit,
            train_score.n_rows,
            test_score.n_rows,
            train_score.accuracy,
            test_score.accuracy if train_score.n_rows else None,
        )

    return create_local_dataframe(
        spark,
        map_concurrently(spark, fit_and_evaluate, hash_limits),
        "hash_limit int, n_train bigint, n_test bigint, train_accuracy double, test_accuracy double",
    )
