"""Corpus pipeline: quality filtering, toxicity filtering, near-deduplication, source mixing and tokenization.

Each stage consumes the output of the previous one. Results are materialized as Parquet in the shared directory, so
losing an executor never recomputes an earlier stage. Each stage's intermediate tables are then deleted.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwood.llm.bpe import Vocabulary, encode_and_decode
from mendwood.llm.jobs import TOXIC, cyclic_weights, fit_toxicity, token_digest_columns
from mendwood.llm.mixing import mix_sources
from mendwood.llm.near_duplicates import drop_near_duplicates
from mendwood.llm.quality import drop_low_quality
from mendwood.sources.tables import read_table
from mendwood.workspace import materialize_and_clean_up


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and are not outliers for their language and source."""
    return drop_low_quality(docs)


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled documents in `sf_dir`."""
    return fit_toxicity(spark, sf_dir).drop_toxic(docs, [TOXIC])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, truncating any that are only partially included."""
    mixed_df = mix_sources(docs, cyclic_weights).documents()
    return mixed_df.withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its token count, round-trip verification digests and token ids."""
    return encode_and_decode(docs, Vocabulary.load()).select(
        "doc_id", *token_digest_columns(), "token_ids"
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_harmless),
    ("near_duplicates", keep_one_of_each),
    ("mixing", mix),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the final output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_clean_up(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs
