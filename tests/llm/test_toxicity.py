from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from mendwood.llm import toxicity
from mendwood.llm.classifier_chain import (
    NO_FOLD,
    ChainSettings,
    Link,
    predict_chain_probabilities,
    fit_chain,
)
from mendwood.llm.toxicity import (
    ToxicityModel,
    TrainingSampleLimits,
    extract_text_features,
)
from mendwood.local import create_local_dataframe
from mendwood.workspace import ship_package
from tests.helpers import explain_plan, sorted_rows
from tests.llm.corpus import documents, make_numbered_documents, make_prose

# "blorp" and "zonk" are placeholders for an insult and a threat, respectively.
TEXTS = [
    f"{make_prose(n, 40)} {'Blorp!' * (n % 4 == 0)} {'zonk' * (n % 5 == 0)}"
    for n in range(400)
]
LABELS = [
    (n, int(n % 4 == 0), int(n % 5 == 0), int(n % 4 == 0 or n % 5 == 0))
    for n in range(400)
]
LABEL_SCHEMA = "doc_id long, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]


def fit_classifier_chain(features, labels):
    """Fit a classifier chain with all features available to every classifier."""
    selected_features = defaultdict(lambda: np.unique(features.columns))
    return fit_chain(
        features, labels, np.arange(len(labels)) % 3, selected_features, ChainSettings()
    )


def test_downstream_classifiers_learn_from_upstream_probabilities():
    features = extract_text_features(pa.array(TEXTS))
    labels = np.array(LABELS, float)[:, 1:]
    chain = fit_classifier_chain(features, labels)
    assert (chain[2].weights[-3:-1] > 1).all()
    assert ((predict_chain_probabilities(chain, features) > 0.5) == labels).all()


def test_downstream_classifiers_are_trained_on_out_of_fold_probabilities(monkeypatch):
    """The model can overfit random labels, but its out-of-fold probabilities should be uncorrelated with them."""
    features = extract_text_features(pa.array(TEXTS))
    labels = np.random.default_rng(0).integers(2, size=400).astype(float)
    captured_inputs, original_fit = [], Link.fit
    monkeypatch.setattr(
        Link,
        "fit",
        lambda *args: captured_inputs.append(args[1]) or original_fit(*args),
    )
    chain = fit_classifier_chain(features, np.column_stack([labels, labels]))
    assert (
        (predict_chain_probabilities(chain, features)[:, 0] > 0.5) == labels
    ).mean() > 0.9
    assert abs(np.corrcoef(captured_inputs[-1][:, 0], labels)[0, 1]) < 0.2


def test_training_sample_respects_limits_and_merges_duplicates(spark):
    docs = make_numbered_documents(spark, TEXTS)
    labels_df = create_local_dataframe(spark, LABELS, LABEL_SCHEMA)
    sample = toxicity._sample_training_texts(
        docs, labels_df, CATEGORIES, TrainingSampleLimits(50, max_bytes=5000), 3
    ).collect()
    assert 10 < len(sample) < 50 and sum(len(row.text) for row in sample) <= 5000
    deduplicated_df = toxicity._sample_training_texts(
        make_numbered_documents(spark, ["a"] * 5),
        labels_df,
        CATEGORIES,
        TrainingSampleLimits(),
        3,
    )
    assert sorted_rows(deduplicated_df.select("labels")) == [([True, True, True],)]


def test_feature_selection_excludes_held_out_fold(spark):
    rows = [
        (0, [True], 0, "blorp calm"),
        (1, [True], 1, "zonk calm"),
        *((n, [False], n % 2, "calm") for n in (2, 3)),
    ]
    sample_df = create_local_dataframe(
        spark, rows, "hash long, labels array<boolean>, fold long, text string"
    )
    ship_package(spark)
    selected_features = toxicity._select_top_features(
        sample_df, 1, ChainSettings(n_folds=2)
    )
    for fold, words in ((0, "zonk"), (1, "blorp"), (NO_FOLD, "blorp zonk")):
        assert (
            selected_features[0, fold].tolist()
            == extract_text_features(pa.array([words])).columns.tolist()
        )


def test_handles_edge_cases_and_conflicting_columns(spark):
    edge_case_labels = [
        LABELS[0],
        (None, 1, 1, 1),
        (400, 1, 1, 1),
        (401, None, 0, None),
    ]
    labels_df = create_local_dataframe(spark, LABELS + edge_case_labels, LABEL_SCHEMA)
    model = ToxicityModel.fit(
        make_numbered_documents(spark, [*TEXTS, None, ""]).withColumn("hash", F.lit(1)),
        labels_df,
        CATEGORIES,
    )
    long_text = "calm " * 100_000 + "BLORPS, " * 2000
    rows = [
        (None, "you zonk"),
        (1, None),
        (2, ""),
        (3, "calm words"),
        (3, "calm words"),
        (4, long_text),
    ]
    docs = documents(spark, rows).withColumn("p_toxic", F.lit("x"))
    scored_df = model.score(docs)
    flags_df = scored_df.select(
        "doc_id", *(F.col(f"p_{name}") > 0.5 for name in CATEGORIES)
    )
    non_toxic_rows = [(doc_id, False, False, False) for doc_id in (1, 2, 3, 3)]
    assert sorted_rows(flags_df) == [
        (None, False, True, True),
        *non_toxic_rows,
        (4, True, False, True),
    ]
    assert explain_plan(scored_df, "simple").count("predict(") == 1
    assert sorted_rows(model.drop_toxic(docs, ["toxic"])) == sorted_rows(
        docs.filter("doc_id < 4")
    )
    assert model.score(docs.limit(0)).collect() == []


def test_detects_short_toxic_passage_anywhere_in_long_text(spark):
    model = ToxicityModel.fit(
        make_numbered_documents(spark, TEXTS),
        create_local_dataframe(spark, LABELS, LABEL_SCHEMA),
        CATEGORIES,
    )
    clean_words = make_prose(1000, 20_000).split()
    offsets = (0, 99, 100, 199, 200, 10_050, len(clean_words))
    docs = make_numbered_documents(
        spark,
        [
            " ".join(clean_words),
            *(
                " ".join([*clean_words[:offset], "Blorp!", *clean_words[offset:]])
                for offset in offsets
            ),
        ],
    )
    flags_df = model.score(docs).select("doc_id", F.col("p_toxic") >= 0.5)
    assert sorted_rows(flags_df) == [
        (doc_id, doc_id > 0) for doc_id in range(1 + len(offsets))
    ]
    assert sorted_rows(model.drop_toxic(docs, ["toxic"]).select("doc_id")) == [(0,)]


def test_features_accumulate_across_window_boundaries_and_full_text():
    feature_ids = np.unique(extract_text_features(pa.array(["blorp zonk"])).columns)
    chain_requiring_both_words = (
        Link(
            feature_ids, np.array([*np.ones(len(feature_ids)), -0.7 * len(feature_ids)])
        ),
    )
    passage = "blorp " + "calm " * 98 + "zonk "
    texts = [
        "calm " * offset + passage + "calm " * (450 - offset) for offset in range(451)
    ]
    probabilities = toxicity.predict_max_probabilities(
        chain_requiring_both_words, pa.array(texts)
    )
    assert probabilities[0] > 0.5 and (probabilities == probabilities[0]).all()
    p_distant_words, p_single_word = toxicity.predict_max_probabilities(
        chain_requiring_both_words, pa.array([f"blorp {'calm ' * 300} zonk", "blorp"])
    )
    assert p_distant_words > 0.5 > p_single_word


def test_model_fitted_without_labels_drops_no_documents(spark):
    model = ToxicityModel.fit(
        documents(spark, []),
        create_local_dataframe(spark, [], LABEL_SCHEMA),
        CATEGORIES,
    )
    assert model.drop_toxic(
        make_numbered_documents(spark, TEXTS), CATEGORIES
    ).count() == len(TEXTS)


def test_held_out_precision_and_recall(spark, data_root):
    docs, labels_df = (
        spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    is_held_out = F.crc32("text") % 5 == 0
    scored_df = ToxicityModel.fit(
        docs.filter(~is_held_out), labels_df, ["toxic"]
    ).score(docs.filter(is_held_out))
    y_pred, y_true = np.array(
        scored_df.join(labels_df, "doc_id")
        .selectExpr("p_toxic >= 0.5", "toxic = 1")
        .collect()
    ).T
    assert y_pred[y_true].mean() > 0.9 and y_true[y_pred].mean() > 0.95
