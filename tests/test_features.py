import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    StopWordsRemover,
    StringIndexer,
    Tokenizer,
    VectorAssembler,
)

from mendwood.local import create_local_dataframe
from mendwood.operators import splitting, terms
from mendwood.operators.dictionary import (
    MAX_LOCAL_VALUE_BYTES,
    MAX_LOCAL_VALUES,
    CategoryDictionary,
)
from mendwood.operators.experiment import COMPATIBLE, HOLDOUT, featurize_table
from mendwood.operators.features import FeatureModel
from mendwood.plans import features
from mendwood.plans.inputs import read_cleaned_profiles, raw_profiles
from mendwood.profiles import PROFILES
from mendwood.spec import Kind, TableSpec
from tests.helpers import sorted_rows

NOTES_SPEC = TableSpec(
    label="label", inputs={"note": Kind.TEXT}, key=("id",), stop_words=()
)


def make_notes(spark, texts):
    return create_local_dataframe(spark, enumerate(texts), "id int, note string")


def test_tokenize_matches_mllib_tokenizer(spark):
    texts = [
        "The  Cat, sat ",
        " a\tB",
        "",
        "  ",
        "x<br>y",
        "a\u00a0b\x0bC\x0c\r\n",
        "ÉTÉ İ ΟΔΟΣ",
        "a\x1f\x85",
    ]
    expected_df = (
        Tokenizer(inputCol="note", outputCol="tokens")
        .transform(make_notes(spark, texts))
        .select("id", "tokens")
    )
    actual_df = terms.tokenize(
        make_notes(spark, [*texts, None]), NOTES_SPEC, ["id"]
    ).select("id", "tokens")
    assert sorted_rows(actual_df) == sorted_rows(expected_df)
    assert sorted_rows(actual_df)[:4] == [
        (0, ["the", "", "cat,", "sat"]),
        (1, ["", "a", "b"]),
        (2, [""]),
        (3, []),
    ]


def test_terms_hash_to_expected_buckets(spark):
    buckets = {
        "a": 467,
        "cat": 451,
        "data": 695,
        "spark": 286,
        "été": 461,
        "abcdefgh": 185,
        "": 372,
    }
    counts_df = terms.explode_bucket_counts(
        terms.count_terms(make_notes(spark, buckets), NOTES_SPEC), NOTES_SPEC, ["id"]
    )
    assert sorted_rows(counts_df) == [
        (row_id, "note", bucket, 1) for row_id, bucket in enumerate(buckets.values())
    ]


def test_bucket_present_in_every_row_has_zero_idf(spark):
    counts_df = terms.count_terms(
        make_notes(spark, ["cat cat data", "data spark", "data"]), NOTES_SPEC
    )
    expected = [
        (0, "note", 451, pytest.approx(2 * math.log(2))),
        (1, "note", 286, pytest.approx(math.log(2))),
    ]
    assert sorted_rows(terms.tf_idf(counts_df, NOTES_SPEC, ["id"])) == expected


def test_vectors_match_mllib_pipeline(spark, sample_dir):
    stages = [
        StringIndexer(
            inputCols=["gender", "user_timezone"],
            outputCols=["label", "user_timezone_value"],
        )
    ]
    for name in ("text", "description"):
        stages += [
            Tokenizer(inputCol=name, outputCol=f"{name}_tokens"),
            StopWordsRemover(inputCol=f"{name}_tokens", outputCol=f"{name}_terms"),
            HashingTF(
                inputCol=f"{name}_terms", outputCol=f"{name}_counts", numFeatures=1000
            ),
            IDF(inputCol=f"{name}_counts", outputCol=f"{name}_value"),
        ]
    input_cols = [
        f"{f.name}_value" if f.kind in (Kind.TEXT, Kind.CATEGORY) else f.name
        for f in PROFILES.layout
    ]
    cleaned_df = read_cleaned_profiles(spark, sample_dir)
    mllib_model = Pipeline(
        stages=[*stages, VectorAssembler(inputCols=input_cols, outputCol="vector")]
    ).fit(cleaned_df)

    expected = (
        mllib_model.transform(cleaned_df)
        .orderBy("row_id")
        .select("label", "vector")
        .collect()
    )
    actual = (
        featurize_table(raw_profiles(spark, sample_dir), PROFILES, COMPATIBLE)
        .vectors()
        .orderBy("row_id")
        .collect()
    )
    assert [row.label_index for row in actual] == [row.label for row in expected]
    np.testing.assert_allclose(
        [r.features.toArray() for r in actual],
        [r.vector.toArray() for r in expected],
        rtol=1e-12,
    )


def test_stored_vectors_mark_timezone_as_nominal_and_are_reproducible(
    spark, awkward_dir, tmp_path
):
    features.featurize_profiles(spark, awkward_dir, str(tmp_path))
    stored_df = spark.read.parquet(f"{tmp_path}/vectors")
    model = FeatureModel.load(spark, f"{tmp_path}/features")

    ml_attr = stored_df.schema["features"].metadata["ml_attr"]
    timezone_attr = {
        "idx": 2003,
        "name": "user_timezone",
        "num_vals": model.categories["user_timezone"].size + 1,
    }
    assert ml_attr["num_attrs"] == 2014 and ml_attr["attrs"]["nominal"] == [
        timezone_attr
    ]
    rebuilt_df = model.transform(
        terms.count_terms(read_cleaned_profiles(spark, awkward_dir), model.spec)
    )
    assert sorted_rows(rebuilt_df.select(stored_df.columns)) == sorted_rows(stored_df)


def test_holdout_features_do_not_leak_test_data(spark, awkward_dir):
    raw_df = raw_profiles(spark, awkward_dir)
    train_df = splitting.keyed_split(raw_df, ["row_id"]).filter(splitting.IS_TRAIN)
    full_input_vectors_df, train_only_vectors_df = (
        featurize_table(df, PROFILES, HOLDOUT).vectors().filter(splitting.IS_TRAIN)
        for df in (raw_df, train_df)
    )
    assert sorted_rows(full_input_vectors_df) == sorted_rows(train_only_vectors_df)


@pytest.mark.parametrize("max_local_values", [2, 100])
def test_dictionary_order_and_unseen_values(spark, max_local_values):
    train_values = ["z", "z", "b", "a", "B", "😀", "\uffee", None]
    dictionary = CategoryDictionary.fit(
        create_local_dataframe(spark, zip(train_values), "v string"),
        "v",
        max_local_values,
    )
    expected = {
        "z": 0,
        "B": 1,
        "a": 2,
        "b": 3,
        "\uffee": 4,
        "😀": 5,
        "new": 6,
        "": 6,
        None: 6,
    }
    assert (
        dict(
            sorted_rows(
                dictionary.encode(
                    create_local_dataframe(spark, zip(expected), "v string"), "v", "i"
                )
            )
        )
        == expected
    )


def test_dictionary_too_large_to_broadcast(spark):
    rng = random.Random(4)
    train_values = [f"junk {rng.randrange(30_000)}" for _ in range(30_000)] + [
        "common"
    ] * 15_000
    dictionary = CategoryDictionary.fit(
        create_local_dataframe(spark, zip(train_values), "v string"), "v"
    )
    assert dictionary.values is None and dictionary.size > MAX_LOCAL_VALUES

    counts = Counter(train_values)
    indexes = {
        value: i
        for i, value in enumerate(
            sorted(counts, key=lambda value: (-counts[value], value))
        )
    }
    input_values = [*train_values, *["unseen"] * 9000, "rare and unseen"]
    encoded_df = dictionary.encode(
        create_local_dataframe(spark, zip(input_values), "v string"), "v", "i"
    )
    assert sorted_rows(encoded_df) == sorted(
        (value, indexes.get(value, len(indexes))) for value in input_values
    )


def test_oversized_values_are_not_stored_on_driver(spark):
    df = create_local_dataframe(
        spark, [("x" * (MAX_LOCAL_VALUE_BYTES + 1),), ("y",)], "v string"
    )
    dictionary = CategoryDictionary.fit(df, "v")
    assert dictionary.values is None
    assert sorted_rows(dictionary.encode(df, "v", "i").select("i")) == [(0,), (1,)]


def test_profile_vector_layout():
    slots = {feature.name: feature.slots for feature in PROFILES.layout}
    assert PROFILES.n_slots == 2014 and "fav_number" not in slots
    assert (slots["text"], slots["description"]) == (range(3, 1003), range(1003, 2003))


def test_spec_round_trip_and_validation():
    spec = replace(PROFILES, stop_words=("a", "é"))
    assert TableSpec.from_json(spec.to_json()) == spec
    assert TableSpec.from_json('{"label": "y", "inputs": {"d": "date"}}').n_slots == 5
    with pytest.raises(ValueError, match="created_epoch"):
        replace(PROFILES, features=("created_epoch",))


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_keyed_split_is_independent_of_partitioning(spark, n_partitions):
    train_df = splitting.keyed_split(
        spark.range(1000).repartition(n_partitions), ["id"]
    ).filter(splitting.IS_TRAIN)
    assert sorted_rows(train_df.selectExpr("count(*)", "sum(id)")) == [(686, 349_799)]


def test_random_split_is_complete_unbiased_and_deterministic(spark, sample_dir):
    split = sorted_rows(features.random_split(spark, sample_dir))
    assert split == sorted_rows(features.random_split(spark, sample_dir))
    assert [row[:2] for row in split] == sorted_rows(
        read_cleaned_profiles(spark, sample_dir).select("row_id", "gender")
    )
    for rows in (
        split,
        split[: len(split) // 2],
        *([row for row in split if row[1] == c] for c in PROFILES.classes),
    ):
        assert (
            abs(sum(row[2] == "train" for row in rows) - 0.7 * len(rows))
            <= 2.3 * math.sqrt(len(rows)) + 1
        )
