"""Classification pipeline for any table: clean, split, featurize, train and evaluate."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from enum import Enum
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendwood.functions.dates import DateReading
from mendwood.functions.quoting import literal
from mendwood.operators import metrics, terms
from mendwood.operators.classifiers import (
    Classifier,
    ForestSettings,
    TreeSettings,
    examples_of,
)
from mendwood.operators.cleaning import as_text, clean_table
from mendwood.operators.features import LABEL_INDEX, FeatureModel
from mendwood.operators.records import BACKSLASH, DOUBLED_QUOTE
from mendwood.operators.splitting import (
    IS_TEST,
    IS_TRAIN,
    SPLIT_SEED,
    TRAIN_SHARE,
    repartition_deterministically,
    train_test_split,
)
from mendwood.parallel import map_concurrently
from mendwood.spec import TableSpec
from mendwood.workspace import checkpoint


class FitOn(str, Enum):
    """The rows used to fit dictionaries and term weights. `ALL` leaks test data into the features."""

    TRAIN = "train"
    ALL = "all"


@dataclass(frozen=True)
class JobOptions:
    """Configuration for a classification job.

    Attributes:
        date_reading: If set, overrides the date parsing mode of the table spec.
        fit_on: Rows used to fit the feature model.
        split_by: Key columns for the train/test split. None uses the table's key; an empty key splits randomly.
        train_share: Expected fraction of rows in the training split.
        seed: Random seed for the split.
        csv_escape: Quote escape character, for jobs that read CSV records.
        models: Settings of the models to train on the same split, at most one of each kind.
    """

    date_reading: DateReading | None = None
    fit_on: FitOn = FitOn.TRAIN
    split_by: tuple[str, ...] | None = None
    train_share: float = TRAIN_SHARE
    seed: int = SPLIT_SEED
    csv_escape: str = DOUBLED_QUOTE
    models: tuple[TreeSettings, ...] = (TreeSettings(), ForestSettings())

    def __post_init__(self) -> None:
        if len({settings.kind for settings in self.models}) < len(self.models):
            raise ValueError(
                "A job trains at most one model of each kind. Compare settings with model_selection.tune."
            )


# Parses dates correctly and fits on training rows only, so test metrics are free of leakage.
HOLDOUT = JobOptions(date_reading=DateReading.CALENDAR, fit_on=FitOn.TRAIN)
# Matches the features of legacy models, but with a reproducible split and correct CSV parsing.
COMPATIBLE = JobOptions(date_reading=DateReading.SWAPPED, fit_on=FitOn.ALL)
# Matches legacy settings, including their flaws. Records are still parsed individually and split by one random draw each.
PARITY = replace(COMPATIBLE, split_by=(), csv_escape=BACKSLASH)


def prepare_training_data(
    raw_df: DataFrame, spec: TableSpec, options: JobOptions = JobOptions()
) -> DataFrame:
    """Clean `raw_df`, hash its terms, split it and checkpoint the result. Training reads only this checkpoint.

    Rows are ordered deterministically first, so that the seeded split and models are reproducible.
    """
    split_key = spec.key if options.split_by is None else options.split_by
    cleaned_df = clean_table(
        repartition_deterministically(raw_df, spec.key), spec, keep=split_key
    )
    term_counts_df = terms.count_terms(
        cleaned_df.withColumn(spec.label, F.expr(as_text(spec.label))), spec
    )
    return checkpoint(
        train_test_split(term_counts_df, split_key, options.train_share, options.seed)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


@dataclass(frozen=True)
class Experiment:
    """A train/test dataset, its fitted feature model, and the trained classifiers keyed by model kind.

    All classifiers share the same `training_examples` DataFrame for fitting and scoring.
    """

    rows: DataFrame
    features: FeatureModel
    classifiers: Mapping[str, Classifier]
    training_examples: DataFrame | None = None

    @cached_property
    def examples(self) -> DataFrame | None:
        """Training and test examples, or None if there are no classifiers. Test examples are built on first access."""
        if not self.classifiers:
            return None
        features = next(iter(self.classifiers.values())).features
        return self.training_examples.unionByName(
            examples_of(self.rows.filter(IS_TEST), features)
        )

    def vectors(self) -> DataFrame:
        """Return the model input: all rows with `label_index` and `features` added."""
        return self.features.transform(self.rows)

    def predictions(self) -> DataFrame:
        """Score all rows with each classifier and union the results, tagged with `model_kind`."""
        return union_all(
            classifier.score_examples(self.examples.drop(LABEL_INDEX)).selectExpr(
                f"{literal(kind)} AS model_kind", "*"
            )
            for kind, classifier in self.classifiers.items()
        )

    def report(self, predictions: DataFrame | None = None) -> DataFrame:
        """Return the confusion matrix and metrics per model and split. Pass stored `predictions` to avoid rescoring."""
        spec = self.features.spec
        group_cols = ["model_kind", "split_name"]
        scored = self.predictions() if predictions is None else predictions
        confusion_df = metrics.confusion_counts(
            scored, spec.label, "predicted_label", group_cols
        )
        classes = sorted(spec.classes or self.features.classes.listed())
        return metrics.classification_report(
            confusion_df, classes, group_cols
        ).withColumnRenamed("label", spec.label)


def featurize_table(
    raw_df: DataFrame, spec: TableSpec, options: JobOptions = JobOptions()
) -> Experiment:
    """Prepare the data and fit the feature model without training any classifiers."""
    spec = replace(spec, date_reading=options.date_reading or spec.date_reading)
    prepared_df = prepare_training_data(raw_df, spec, options)
    fit_df = (
        prepared_df.filter(IS_TRAIN) if options.fit_on == FitOn.TRAIN else prepared_df
    )
    return Experiment(prepared_df, FeatureModel.fit(fit_df, spec), {})


def classify_table(
    raw_df: DataFrame, spec: TableSpec, options: JobOptions = JobOptions()
) -> Experiment:
    """Run the full job: call `featurize_table`, then fit the models in `options` on the training split."""
    experiment = featurize_table(raw_df, spec, options)
    train_df = experiment.rows.filter(IS_TRAIN)
    features = experiment.features.for_learning(
        train_df, is_fitted_on=options.fit_on == FitOn.TRAIN
    )
    examples = examples_of(train_df, features)
    fit = partial(Classifier.fit_examples, examples, features)
    fitted = zip(
        options.models, map_concurrently(raw_df.sparkSession, fit, options.models)
    )
    classifiers = {settings.kind: model for settings, model in fitted}
    return replace(experiment, classifiers=classifiers, training_examples=examples)
