"""Trees trained on sparse bins match those from MLlib's dense estimators, node by node."""

from dataclasses import replace
from unittest.mock import Mock, patch

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.linalg import Vectors

from mendwood.operators import tree_growth, tree_splits
from mendwood.operators.classifiers import (
    Classifier,
    ForestSettings,
    TreeSettings,
    examples_of,
)
from mendwood.operators.experiment import featurize_table
from mendwood.operators.features import FEATURES, LABEL_INDEX
from mendwood.operators.tree_bins import Bins
from mendwood.operators.tree_splits import (
    RoutingTable,
    _build_histogram,
    _CandidateSlotIndex,
)
from mendwood.spec import Kind, TableSpec
from mendwood.workspace import checkpoint, ship_package
from tests.helpers import sorted_rows

ORDERS_SPEC = TableSpec(
    key=("id",),
    label="y",
    inputs={
        "x": Kind.NUMBER,
        "shop": Kind.CATEGORY,
        "town": Kind.CATEGORY,
        "note": Kind.TEXT,
    },
    n_buckets=200,
)


def make_orders(spark, n_rows, n_classes=3, spec=ORDERS_SPEC):
    """Featurize synthetic orders with a noisy label, a signed number, low- and high-cardinality categories, and two-word text."""
    df = spark.range(n_rows).selectExpr(
        "id",
        "IF(id % 4 = 0, 0, hash(id, 1) % 500) AS x",
        "pmod(hash(id, 2), 4) AS shop",
        "pmod(hash(id, 3), 25) AS town",
        "concat('w', pmod(hash(id, 4), 9), ' w', pmod(hash(id, 5), 300)) AS note",
    )
    signal_expr = "int(x > -90) + shop % 2 + int(town % 3 = 0) + int(note LIKE 'w1 %') + int(hash(id, 6) % 5 = 0)"
    return featurize_table(
        checkpoint(df.selectExpr("*", f"({signal_expr}) % {n_classes} AS y")), spec
    )


def get_examples_and_features(experiment):
    features = experiment.features.for_learning(experiment.rows)
    return examples_of(experiment.rows, features), features


def tree_structure(model):
    return model.toDebugString.splitlines()[1:]


@pytest.mark.parametrize(
    ("n_rows", "n_classes", "settings"),
    [
        (3000, 3, TreeSettings()),
        (15_000, 2, TreeSettings(max_bins=32, seed=-7)),
        (30_000, 3, ForestSettings(max_bins=32, max_depth=6)),
        (3000, 2, ForestSettings(max_depth=8, min_rows=3, n_trees=3)),
        (3000, 3, ForestSettings(max_depth=3, min_rows=3, n_trees=2, max_memory_mb=0)),
    ],
)
def test_sparse_training_matches_mllib(spark, monkeypatch, n_rows, n_classes, settings):
    examples_df, features = get_examples_and_features(
        make_orders(spark, n_rows, n_classes)
    )
    dense_model = settings.estimator().fit(examples_df.select(LABEL_INDEX, FEATURES))
    for estimator_cls in (DecisionTreeClassifier, RandomForestClassifier):
        monkeypatch.setattr(
            estimator_cls,
            "fit",
            lambda *_: pytest.fail("The rows were binned densely."),
        )
    sparse_model = Classifier.fit_examples(examples_df, features, settings).model
    assert len(tree_structure(dense_model)) > 10 and tree_structure(
        sparse_model
    ) == tree_structure(dense_model)
    assert sparse_model.featureImportances == dense_model.featureImportances
    for (vector,) in examples_df.select(FEATURES).take(20):
        assert sparse_model.predictProbability(
            vector
        ) == dense_model.predictProbability(vector)


def test_candidates_differing_only_in_depth_share_training_passes(spark, monkeypatch):
    examples_df, features = get_examples_and_features(make_orders(spark, 3000))
    candidates = [ForestSettings(max_depth=depth, min_rows=5) for depth in (2, 4)]
    monkeypatch.setattr(tree_growth, "best_splits", Mock(wraps=tree_growth.best_splits))
    classifiers = Classifier.fit_each(examples_df, features, candidates)
    assert tree_growth.best_splits.call_count == 4
    for settings, classifier in zip(candidates, classifiers, strict=True):
        assert tree_structure(classifier.model) == tree_structure(
            settings.estimator().fit(examples_df.select(LABEL_INDEX, FEATURES))
        )


def test_binned_blocks_are_sparse_and_unpersisted_on_exit(spark):
    with tree_growth.training_set(
        *get_examples_and_features(make_orders(spark, 3000)), *ForestSettings().binning
    ) as training_set:
        ((n_rows, n_entries),) = sorted_rows(
            training_set.blocks.selectExpr(
                "sum(length(labels)) / 4", "sum(length(bins))"
            )
        )
        assert n_rows == 3000 and n_entries <= 5 * n_rows
    assert not training_set.blocks.storageLevel.useMemory


@pytest.mark.parametrize(("n_buckets", "has_bit_sets"), [(2000, True), (5000, False)])
def test_forests_on_high_dimensional_vectors_match_mllib(
    spark, monkeypatch, n_buckets, has_bit_sets
):
    monkeypatch.setattr(tree_growth, "best_splits", Mock(wraps=tree_growth.best_splits))
    examples_df, features = get_examples_and_features(
        make_orders(spark, 3000, spec=replace(ORDERS_SPEC, n_buckets=n_buckets))
    )
    settings = ForestSettings(max_depth=6, min_rows=2, max_bins=300)
    dense_model = settings.estimator().fit(examples_df.select(LABEL_INDEX, FEATURES))
    sparse_model = Classifier.fit_examples(examples_df, features, settings).model
    assert len(tree_structure(dense_model)) > 100 and tree_structure(
        sparse_model
    ) == tree_structure(dense_model)
    _, _, split_search = tree_growth.best_splits.call_args.args
    assert (_CandidateSlotIndex(split_search).sets is not None) == has_bit_sets


def test_rows_are_routed_individually_only_after_leaving_trunk_path():
    # Entry 1 routes bin 0 of slot 0 to entry 2, an open node. Entry 3, on the trunk path, routes category 1 of slot 1 right.
    routing_table = RoutingTable(
        trunks=np.array([[1], [3], [4]]),
        slot=np.array([0, 0, 0, 1, 0, 0]),
        left=np.array([0, 2, 2, 4, 4, 0]),
        first_side=np.array([0, 2, 0, 5, 0, 0]),
        sides=np.array([0, 0, 0, 1, 1, 0, 1], np.uint8),
        open_node=np.array([-1, -1, 0, -1, 1, -1]),
    )
    bin_matrix = np.array([[0, 1, 1, 2], [0, 0, 1, 0]], np.uint8)
    assert routing_table.steps_on_trunks(bin_matrix, max_bins=2).tolist() == [
        [0, 2, 1, 2]
    ]
    assert dict(zip(*routing_table.follow(bin_matrix, 2, np.arange(4)))) == {
        0: 0,
        1: 1,
        3: 1,
    }


def test_binning_is_vectorized_across_slots():
    thresholds = [[], [0.5], list(np.linspace(-3, 3, 159)), []]
    bins = Bins(max_bins=160, borders=thresholds, n_categories={3: 4}, n_classes=2)
    values = np.array([-np.inf, 0, 0.5, 0.6, *thresholds[2], np.inf])
    expected = np.concatenate(
        [np.searchsorted(slot_thresholds, values) for slot_thresholds in thresholds[:3]]
    )
    assert np.array_equal(
        bins.of(np.repeat(range(3), len(values)), np.tile(values, 3)), expected
    )
    assert bins.of(np.full(4, 3), np.arange(4.0)).tolist() == [0, 1, 2, 3]


def test_histogram_skips_per_row_lookups_for_large_nodes(spark, monkeypatch):
    examples_df, features = get_examples_and_features(make_orders(spark, 3000))
    monkeypatch.setattr(tree_growth, "best_splits", Mock(wraps=tree_growth.best_splits))
    with tree_growth.training_set(
        examples_df.coalesce(1), features, *ForestSettings().binning
    ) as training_set:
        tree_growth.grow_trees(
            training_set, n_tried=15, max_depth=3, min_rows=2, seed=1, max_memory_mb=256
        )
        batches = training_set.blocks.drop("class_counts").toArrow().to_batches()
    _, routing_table, split_search = tree_growth.best_splits.call_args.args

    def build_histogram_and_count_lookups():
        with patch.object(
            _CandidateSlotIndex,
            "_intersect",
            autospec=True,
            side_effect=_CandidateSlotIndex._intersect,
        ) as intersect_spy:
            return _build_histogram(batches, routing_table, split_search), sum(
                len(call.args[2]) for call in intersect_spy.call_args_list
            )

    histogram, n_lookups = build_histogram_and_count_lookups()
    monkeypatch.setattr(tree_splits, "BUSY_VISITS", 3001)
    expected, n_baseline_lookups = build_histogram_and_count_lookups()
    assert (
        np.array_equal(histogram, expected) and 0 < n_lookups < n_baseline_lookups / 5
    )


def test_bin_thresholds_are_fitted_without_sending_vectors_to_python(spark):
    examples_df, features = get_examples_and_features(make_orders(spark, 3000))
    dataframe_cls = type(examples_df)
    with patch.object(
        dataframe_cls, "mapInArrow", autospec=True, side_effect=dataframe_cls.mapInArrow
    ) as map_in_arrow_spy:
        bins = Bins.fit(
            examples_df,
            3000,
            features.spec.n_slots,
            {1: 5, 2: 26},
            n_classes=3,
            max_bins=32,
            seed=0,
        )
    assert bins.borders[0] and bins.borders[1] == bins.borders[2] == []
    assert [call.args[0].columns for call in map_in_arrow_spy.call_args_list] == [
        ["slot", "tally"]
    ]


def test_bin_thresholds_are_sampled_after_filtering(spark):
    examples_df, features = get_examples_and_features(make_orders(spark, 45_000))
    filtered_df = examples_df.filter("id % 3 > 0")
    fit_args = (30_000, features.spec.n_slots, {1: 5, 2: 26}, 3, 32)
    assert Bins.fit(filtered_df, *fit_args, seed=0) == Bins.fit(
        checkpoint(filtered_df), *fit_args, seed=0
    )


def test_blocks_store_each_slot_index_once_and_use_three_bytes_per_entry(spark):
    ship_package(spark)
    bins = Bins(
        max_bins=4,
        borders=[[0.5], [-1.0, 1.0], [0.5], [0.5, 1.5]],
        n_categories={},
        n_classes=2,
    )
    vectors = [
        Vectors.sparse(4, {3: 2.0}),
        Vectors.dense(1, -2, 0, 1),
        Vectors.sparse(4, {1: 2.0, 2: 0.1}),
    ]
    examples_df = spark.createDataFrame(
        [(0, vector) for vector in vectors], [LABEL_INDEX, FEATURES]
    ).coalesce(1)
    (block,) = bins.blocks(examples_df, n_trees=1, bootstrap_seed=None).collect()
    slots = np.frombuffer(block.slots, np.int32)
    run_lengths = np.frombuffer(block.lengths, np.uint16)
    entries = sorted(
        zip(
            np.repeat(slots, run_lengths),
            np.frombuffer(block.rows, np.uint16),
            block.bins,
            strict=True,
        )
    )
    assert entries == [(0, 1, 1), (1, 0, 1), (1, 2, 2), (3, 0, 2), (3, 1, 1)]
    assert slots.tolist() == [0, 1, 3] and len(block.rows + block.bins) == 3 * len(
        entries
    )
