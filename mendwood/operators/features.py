"""Fitted feature transformation from cleaned rows to feature vectors."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwood.functions.quoting import identifier
from mendwood.local import collect_at_most, create_local_dataframe
from mendwood.operators import terms
from mendwood.operators.dictionary import CategoryDictionary
from mendwood.parallel import map_concurrently
from mendwood.spec import Feature, Kind, TableSpec

FEATURES = "features"
LABEL_INDEX = "label_index"

_SETTINGS_SCHEMA = "spec string, idf string, n_examples bigint"


@dataclass(frozen=True)
class FeatureModel:
    """Category dictionaries and IDF weights that are fitted once and can be applied to any dataset.

    The input is cleaned rows whose text columns have been hashed by `terms.count_terms`. That step is
    the expensive one and needs no fitting, so jobs run it once and reuse the result across models.

    Attributes:
        spec: The table specification.
        classes: The dictionary for the label column.
        categories: The dictionary for each categorical column.
        idf: The IDF weight of every hash bucket, per text column.
        n_examples: The number of training rows, set by `for_learning`.
    """

    spec: TableSpec
    classes: CategoryDictionary
    categories: Mapping[str, CategoryDictionary]
    idf: Mapping[str, Sequence[float]]
    n_examples: int | None = None

    @classmethod
    def fit(cls, counted: DataFrame, spec: TableSpec) -> FeatureModel:
        """Fit on all rows of `counted`, which is scanned several times and should be checkpointed."""
        category_columns = spec.of_kind(Kind.CATEGORY)
        jobs = [partial(_fit_idf, counted, spec)]
        jobs += [
            partial(CategoryDictionary.fit, counted, column)
            for column in (spec.label, *category_columns)
        ]
        idf, classes, *categories = map_concurrently(
            counted.sparkSession, lambda job: job(), jobs
        )
        return cls(spec, classes, dict(zip(category_columns, categories)), idf)

    def without(self, input_columns: Collection[str]) -> FeatureModel:
        """Return a copy of the model that excludes the features derived from `input_columns`."""
        remaining_features = tuple(
            feature.name
            for feature in self.spec.layout
            if feature.source not in input_columns
        )
        return replace(self, spec=replace(self.spec, features=remaining_features))

    def for_learning(
        self, train_df: DataFrame, is_fitted_on: bool = False
    ) -> FeatureModel:
        """Return a copy with the same IDF weights, and classes and categories reindexed from `train_df`.

        Index order breaks ties, so without reindexing, non-training rows seen by this model could leak into training.
        Set `is_fitted_on` if the model was fitted on exactly these rows: the indexes already match, so no scan is needed.
        """
        if is_fitted_on:
            return replace(self, n_examples=self.classes.n_rows)
        columns = [self.spec.label, *self.categories]
        classes, *categories = map_concurrently(
            train_df.sparkSession, partial(CategoryDictionary.fit, train_df), columns
        )
        reindexed_categories = dict(zip(self.categories, categories))
        return replace(
            self,
            classes=classes,
            categories=reindexed_categories,
            n_examples=classes.n_rows,
        )

    def n_categories(self, column: str) -> int:
        """Return the number of indexes for a categorical column: one per value (uncapped), plus one for unseen values.

        MLlib does not allow more indexes than training rows. If every training row has a distinct value, unseen
        values therefore share the last value's index.
        """
        n_values = self.categories[column].size
        return max(n_values + (n_values != self.n_examples), 1)

    def index_label(self, df: DataFrame) -> DataFrame:
        """Add `label_index`. Labels not seen during fitting get an index equal to the number of classes."""
        return self.classes.encode(df, self.spec.label, LABEL_INDEX)

    def assemble(self, counted: DataFrame) -> DataFrame:
        """Add `features`, an unscaled and mostly sparse vector with categorical features marked as nominal."""
        layout = self.spec.layout
        encoded_df = counted
        for feature in layout:
            if feature.kind is Kind.CATEGORY:
                encoded_df = self.categories[feature.name].encode(
                    encoded_df, feature.name, _temp_column_name(feature)
                )
        original_columns = [identifier(name) for name in counted.columns]
        inputs_df = encoded_df.selectExpr(
            *original_columns,
            *(
                f"{self._value(feature)} AS {_temp_column_name(feature)}"
                for feature in layout
            ),
        )

        weights = np.concatenate(
            [self.idf[f.name] if f.kind is Kind.TEXT else [1.0] for f in layout]
        )
        assembler = VectorAssembler(
            inputCols=[_temp_column_name(feature) for feature in layout],
            outputCol="_unweighted",
        )
        idf_scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(weights),
            inputCol="_unweighted",
            outputCol=FEATURES,
        )
        unweighted_df = assembler.transform(inputs_df).withMetadata("_unweighted", {})
        return (
            idf_scaler.transform(unweighted_df)
            .selectExpr(*original_columns, FEATURES)
            .withMetadata(FEATURES, self._attributes())
        )

    def transform(self, counted: DataFrame) -> DataFrame:
        """Add the `label_index` and `features` columns."""
        return self.assemble(self.index_label(counted))

    def _value(self, feature: Feature) -> str:
        if feature.kind is Kind.TEXT:
            return identifier(terms.counts_column(feature.name))
        if feature.kind is Kind.CATEGORY:
            return f"least({_temp_column_name(feature)}, {self.n_categories(feature.name) - 1})"
        return identifier(feature.name)

    def _attributes(self) -> dict:
        """Build the vector's MLlib attribute metadata. Unlisted slots are treated as numeric."""
        nominal, numeric = [], []
        for feature in self.spec.layout:
            attr = {"idx": feature.slots.start, "name": feature.name}
            if feature.kind is Kind.CATEGORY:
                nominal.append(attr | {"num_vals": self.n_categories(feature.name)})
            elif feature.kind is not Kind.TEXT:
                numeric.append(attr)
        attrs_by_kind = {
            kind: attrs
            for kind, attrs in (("nominal", nominal), ("numeric", numeric))
            if attrs
        }
        return {"ml_attr": {"num_attrs": self.spec.n_slots, "attrs": attrs_by_kind}}

    def save(self, path: str) -> None:
        """Save the model to `path`, overwriting any existing model."""
        for index, dictionary in enumerate([self.classes, *self.categories.values()]):
            dictionary.save(f"{path}/dictionary-{index}")
        settings = [(self.spec.to_json(), json.dumps(self.idf), self.n_examples)]
        settings_df = create_local_dataframe(
            self.classes.entries.sparkSession, settings, _SETTINGS_SCHEMA
        )
        settings_df.write.mode("overwrite").parquet(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureModel:
        """Load a model written by `save`."""
        settings = (
            spark.read.schema(_SETTINGS_SCHEMA).parquet(f"{path}/settings").first()
        )
        spec = TableSpec.from_json(settings.spec)
        dictionaries = {
            column: CategoryDictionary.load(spark, f"{path}/dictionary-{index}")
            for index, column in enumerate([spec.label, *spec.of_kind(Kind.CATEGORY)])
        }
        return cls(
            spec,
            dictionaries.pop(spec.label),
            dictionaries,
            json.loads(settings.idf),
            settings.n_examples,
        )


def _temp_column_name(feature: Feature) -> str:
    """Return the name of the temporary column that holds a feature until the vector is assembled."""
    return f"_slot_{feature.slots.start}"


def _fit_idf(counted: DataFrame, spec: TableSpec) -> dict[str, list[float]]:
    idf = {column: [0.0] * spec.n_buckets for column in spec.of_kind(Kind.TEXT)}
    if idf:
        weights_df = terms.idf_weights(
            terms.explode_document_buckets(counted, spec), spec
        ).select("text_column", "bucket_no", "idf")
        for column, bucket, weight in collect_at_most(
            weights_df, len(idf) * spec.n_buckets, "term weights"
        ):
            idf[column][bucket] = weight
    return idf


def explode_features(
    features_df: DataFrame, spec: TableSpec, keep_columns: Sequence[str]
) -> DataFrame:
    """Explode `features` into rows of `keep_columns`, `slot` and `slot_value`, omitting zeros only for text slots."""
    scalar_slots = [
        feature.slots.start for feature in spec.layout if feature.kind is not Kind.TEXT
    ]
    scalar_slots_sql = f"CAST(array({', '.join(map(str, scalar_slots))}) AS ARRAY<INT>)"
    stored_slots_sql = f"coalesce(_vector.indices, sequence(0, {spec.n_slots - 1}))"
    # Scalar slots missing from a sparse vector are appended last, so arrays_zip pads their values with null.
    entries_sql = f"inline(arrays_zip(array_union({stored_slots_sql}, {scalar_slots_sql}), _vector.values)) AS (slot, slot_value)"
    quoted_columns = [identifier(name) for name in keep_columns]
    return (
        features_df.withColumn("_vector", F.unwrap_udt(FEATURES))
        .selectExpr(*quoted_columns, entries_sql)
        .filter(f"slot_value <> 0 OR array_contains({scalar_slots_sql}, slot)")
        .selectExpr(*quoted_columns, "slot", "coalesce(slot_value, 0D) AS slot_value")
    )
