"""Decision tree and random forest classifiers that pair an MLlib model with its feature model."""

from __future__ import annotations

import logging
import math
from collections import ChainMap
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwood.functions.quoting import identifier
from mendwood.local import create_local_dataframe
from mendwood.operators.features import FEATURES, LABEL_INDEX, FeatureModel
from mendwood.operators.splitting import repartition_deterministically
from mendwood.operators.terms import counts_column
from mendwood.operators.tree_growth import grow_trees, training_set
from mendwood.operators.tree_models import to_mllib_model
from mendwood.parallel import map_concurrently
from mendwood.spec import Kind
from mendwood.workspace import checkpoint

log = logging.getLogger(__name__)

TREE = "tree"
FOREST = "forest"

SCORING_TASKS_PER_CORE = 2


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for a single decision tree using Gini impurity.

    Attributes:
        max_depth: Maximum number of splits from the root to a leaf. Also bounds the model size.
        min_rows: Minimum number of rows in each child of a split.
        max_bins: Number of bins per numeric feature. Increased if a categorical feature has more values.
        seed: Random seed for sampling rows, features and bin boundaries.
        max_memory_mb: Memory budget per task for split statistics. A larger budget means fewer passes.
        cache_node_ids: Whether `estimator` caches each row's node ID. `Classifier` keeps no such cache.
        checkpoint_interval: Number of passes between checkpoints of the node ID cache.
    """

    kind: ClassVar[str] = TREE

    max_depth: int = 5
    min_rows: int = 1
    max_bins: int = 160
    seed: int = 0
    max_memory_mb: int = 256
    cache_node_ids: bool = False
    checkpoint_interval: int = 10

    def __post_init__(self) -> None:
        if not 0 <= self.max_depth <= 30 or self.min_rows < 1 or self.max_bins < 2:
            raise ValueError(
                "A tree needs a max_depth from 0 to 30, min_rows of 1 or more and max_bins of 2 or more."
            )

    @property
    def binning(self) -> tuple[int, int, int]:
        """The settings that determine the `training_set`: bin count, seed and number of bootstrap samples."""
        return self.max_bins, self.seed, 0

    def n_tried(self, n_slots: int) -> int:
        """Return the number of feature slots considered as split candidates at each node."""
        return n_slots

    def estimator(self) -> DecisionTreeClassifier | RandomForestClassifier:
        """Build the equivalent MLlib estimator. It trains the same trees as `Classifier.fit`, using dense rows."""
        return DecisionTreeClassifier(leafCol="_leaf", **self._parameters())

    def _parameters(self) -> dict:
        return {
            "featuresCol": FEATURES,
            "labelCol": LABEL_INDEX,
            "probabilityCol": "_probability",
            "rawPredictionCol": "",
            "predictionCol": "",
            "maxDepth": self.max_depth,
            "minInstancesPerNode": self.min_rows,
            "maxBins": self.max_bins,
            "seed": self.seed,
            "maxMemoryInMB": self.max_memory_mb,
            "cacheNodeIds": self.cache_node_ids,
            "checkpointInterval": self.checkpoint_interval,
        }


@dataclass(frozen=True)
class ForestSettings(TreeSettings):
    """Hyperparameters for a forest of `n_trees` bootstrapped trees with sqrt(n_slots) candidate features per node."""

    kind: ClassVar[str] = FOREST

    n_trees: int = 20
    max_depth: int = 20
    min_rows: int = 70
    cache_node_ids: bool = True
    # Use the default seed of Spark's JVM API, since the PySpark default varies between processes.
    seed: int = 207336481

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.n_trees < 1:
            raise ValueError("A forest needs at least one tree.")

    @property
    def binning(self) -> tuple[int, int, int]:
        return self.max_bins, self.seed, self.n_trees

    def n_tried(self, n_slots: int) -> int:
        return math.ceil(math.sqrt(n_slots))

    def estimator(self) -> RandomForestClassifier:
        return RandomForestClassifier(
            numTrees=self.n_trees, featureSubsetStrategy="sqrt", **self._parameters()
        )


def examples_of(counted: DataFrame, features: FeatureModel) -> DataFrame:
    """Replace term counts with `label_index` and `features`, and checkpoint the result for reuse across fits."""
    spec = features.spec
    vectors = features.transform(counted).drop(
        *map(counts_column, spec.of_kind(Kind.TEXT))
    )
    is_shuffled = any(
        dictionary.values is None
        for dictionary in (features.classes, *features.categories.values())
    )
    return checkpoint(
        repartition_deterministically(vectors, spec.key) if is_shuffled else vectors
    )


@dataclass(frozen=True)
class Classifier:
    """A fitted decision tree or random forest and the feature model used to train it.

    If the training set is empty, `model` is None and every prediction is null. An empty fold or
    sample therefore produces missing values in a report instead of failing the job.
    """

    features: FeatureModel
    model: DecisionTreeClassificationModel | RandomForestClassificationModel | None

    @classmethod
    def fit(
        cls, counted: DataFrame, features: FeatureModel, settings: TreeSettings
    ) -> Classifier:
        """Fit a classifier on all rows of `counted`, a checkpointed DataFrame with term counts."""
        features = features.for_learning(counted)
        return cls.fit_examples(examples_of(counted, features), features, settings)

    @classmethod
    def fit_examples(
        cls, examples: DataFrame, features: FeatureModel, settings: TreeSettings
    ) -> Classifier:
        """Fit on the output of `examples_of`. `features` must come from `for_learning` on the same rows."""
        return cls.fit_each(examples, features, [settings])[0]

    @classmethod
    def fit_each(
        cls, examples: DataFrame, features: FeatureModel, grid: Sequence[TreeSettings]
    ) -> list[Classifier]:
        """Like `fit_examples`, but concurrently fit one classifier for each entry in `grid`.

        Settings with the same `binning` share a binned dataset. Those differing only in depth share upper tree levels.
        """
        if not features.n_examples:
            for settings in grid:
                log.warning(
                    "There are no rows to fit a %s on. It will predict null.",
                    settings.kind,
                )
            return [cls(features, None) for _ in grid]
        spark = examples.sparkSession

        def fit_depth_variants(base: TreeSettings) -> dict[TreeSettings, Classifier]:
            dataset = datasets[base.binning]
            n_candidates = base.n_tried(features.spec.n_slots)
            variants = {
                settings.max_depth: settings
                for settings in grid
                if replace(settings, max_depth=0) == base
            }
            trees, fitted = None, {}
            for depth in sorted(variants, reverse=True):
                if trees is None or trees.level_depth < depth:
                    trees = grow_trees(
                        dataset,
                        n_candidates,
                        depth,
                        base.min_rows,
                        base.seed,
                        base.max_memory_mb,
                    )
                fitted[variants[depth]] = cls(
                    features, to_mllib_model(spark, trees, variants[depth].estimator())
                )
            return fitted

        with ExitStack() as stack:
            binnings = {settings.binning for settings in grid}
            datasets = {
                binning: stack.enter_context(training_set(examples, features, *binning))
                for binning in binnings
            }
            base_settings = {replace(settings, max_depth=0) for settings in grid}
            classifiers = ChainMap(
                *map_concurrently(spark, fit_depth_variants, base_settings)
            )
        return [classifiers[settings] for settings in grid]

    def score(self, counted: DataFrame) -> DataFrame:
        """Add `predicted_label`, `confidence`, `probabilities` (in class index order) and `leaf_no`.

        `leaf_no` is only populated for a single decision tree; it is null for a forest.
        """
        return self.score_examples(self.features.assemble(counted))

    def score_examples(self, examples: DataFrame) -> DataFrame:
        """Like `score`, for rows already featurized for this classifier. Drops the `features` column."""
        if self.model is None:
            scored = examples.withColumn(
                "probabilities", F.lit(None).cast("array<double>")
            )
        else:
            # Cap the task count: every task deserializes the full model, whose size grows with the data.
            df = examples.coalesce(
                SCORING_TASKS_PER_CORE
                * examples.sparkSession.sparkContext.defaultParallelism
            )
            scored = self.model.transform(df).withColumn(
                "probabilities", vector_to_array(F.col("_probability"))
            )
        scored = scored.withColumn(
            "_best",
            F.expr("array_position(probabilities, array_max(probabilities)) - 1"),
        )
        leaf_expr = (
            "_leaf"
            if isinstance(self.model, DecisionTreeClassificationModel)
            else "NULL"
        )
        return self.features.classes.decode(scored, "_best", "_label").selectExpr(
            *(identifier(name) for name in examples.columns if name != FEATURES),
            "_label AS predicted_label",
            "array_max(probabilities) AS confidence",
            "probabilities",
            f"CAST({leaf_expr} AS BIGINT) AS leaf_no",
        )

    def of_class(self, array_expr: str, label: str) -> str:
        """Return SQL for the `label` element of a per-class array such as `probabilities`, or 0 for an unseen class."""
        return (
            f"coalesce(get({array_expr}, {self.features.classes.index_of(label)}), 0)"
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each `slot` with its `source_column` and `importance` (share of the total impurity decrease)."""
        spec = self.features.spec
        scores = (
            [0.0] * spec.n_slots
            if self.model is None
            else self.model.featureImportances.toArray()
        )
        rows = [
            (slot, feature.source, float(scores[slot]))
            for feature in spec.layout
            for slot in feature.slots
        ]
        return create_local_dataframe(
            spark, rows, "slot int, source_column string, importance double"
        )

    def save(self, path: str) -> None:
        """Save the dictionaries, weights and trees under `path`, overwriting any existing ones."""
        self.features.save(f"{path}/features")
        PipelineModel(
            [] if self.model is None else [self.model]
        ).write().overwrite().save(f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load a classifier written by `save`."""
        stages = PipelineModel.load(f"{path}/trees").stages
        return cls(
            FeatureModel.load(spark, f"{path}/features"), stages[0] if stages else None
        )
