import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mendwood.local import create_local_dataframe
from mendwood.workspace import materialize
from tests.llm.corpus import documents, make_prose, with_conflicting_columns

CLEAN_DOCS = [(n, make_prose(n, 60 + n), "en", f"source{n % 2}") for n in range(120)]
EDGE_CASE_DOCS = [
    (None, make_prose(500, 90), None, None),
    (120, make_prose(501, 8000), "en", "source0"),
    CLEAN_DOCS[0],
]
LOW_QUALITY_DOCS = [
    (200, None),
    (201, ""),
    (202, "too short"),
    (203, make_prose(502, 90).replace(" ", "### ")),
]
# "blorp" is a placeholder for an insult.
TOXIC_DOCS = [(n, f"{make_prose(n, 90)} You blorp, blorp.") for n in range(300, 330)]
DUPLICATE_DOCS = [(400, CLEAN_DOCS[5][1]), (401, CLEAN_DOCS[99][1] + " One more.")]


def write_corpus(spark, output_dir, rows):
    docs = with_conflicting_columns(
        documents(spark, rows).withColumn("n_chars", F.length("text").cast("long")),
        "kept",
        "size",
    )
    docs.write.parquet(f"{output_dir}/documents.parquet")
    labels = [
        (row[0], int(row not in LOW_QUALITY_DOCS), int(row in TOXIC_DOCS))
        for row in rows
        if row[0] and row[0] % 3
    ]
    create_local_dataframe(
        spark, labels, "doc_id long, quality int, toxic int"
    ).write.parquet(f"{output_dir}/labels.parquet")
    return spark.read.parquet(f"{output_dir}/documents.parquet")


def test_each_stage_produces_expected_output(spark, tmp_path):
    docs = input_df = write_corpus(
        spark,
        tmp_path,
        CLEAN_DOCS + EDGE_CASE_DOCS + LOW_QUALITY_DOCS + TOXIC_DOCS + DUPLICATE_DOCS,
    )
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        stage_outputs.append(docs.collect())
    quality_filtered, toxicity_filtered, deduplicated, mixed, encoded = stage_outputs

    def get_sorted_ids(rows):
        return sorted(str(row[0]) for row in rows)

    def count_words(rows):
        return sum(len(row.text.split()) for row in rows)

    assert get_sorted_ids(quality_filtered) == get_sorted_ids(
        CLEAN_DOCS + EDGE_CASE_DOCS + TOXIC_DOCS + DUPLICATE_DOCS
    )
    assert get_sorted_ids(toxicity_filtered) == get_sorted_ids(
        CLEAN_DOCS + EDGE_CASE_DOCS + DUPLICATE_DOCS
    )
    assert get_sorted_ids(deduplicated) == get_sorted_ids(
        CLEAN_DOCS + EDGE_CASE_DOCS[:2]
    )
    assert count_words(mixed) == pytest.approx(1.5 * count_words(deduplicated), abs=2)
    assert all(row.n_chars == len(row.text) for row in mixed)
    digests = sorted(hashlib.sha256(row.text.encode()).hexdigest() for row in mixed)
    assert sorted(row.decoded_sha256 for row in encoded) == digests and get_sorted_ids(
        encoded
    ) == get_sorted_ids(mixed)


def test_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
