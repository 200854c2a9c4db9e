"""Predefined jobs for the corpus tables in a data directory: `documents`, `labels`, `pages` and `embeddings`."""

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwood.llm.bpe import Vocabulary, encode_and_decode
from mendwood.llm.html_text import extract_main_text
from mendwood.llm.language_model import LanguageModel
from mendwood.llm.licenses import scan_licenses
from mendwood.llm.mixing import mix_sources
from mendwood.llm.near_duplicates import find_duplicate_clusters
from mendwood.llm.quality import evaluate_quality
from mendwood.llm.top_k import quantise_vector, top_inner_products
from mendwood.llm.toxicity import ToxicityModel
from mendwood.sources.tables import read_table

__all__ = [
    "extract_page_text",
    "screen_documents",
    "flag_toxic_documents",
    "scan_document_licenses",
    "find_near_duplicates",
    "score_documents",
    "mix_documents",
    "tokenize_documents",
    "search_embeddings",
]

SOURCE_WEIGHTS = (5, 2, 1)
SPAM, TOXIC = "spam", "toxic"


def cyclic_weights(sources: Sequence[str | None]) -> list[int]:
    """Return one weight per source, cycling through `SOURCE_WEIGHTS`."""
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a classifier chain on the `labels` table that predicts spam (low quality) first, then toxicity."""
    labels = read_table(spark, data_dir, "labels").withColumn(
        SPAM, F.col("quality") == 0
    )
    return ToxicityModel.fit(
        read_table(spark, data_dir, "documents"), labels, [SPAM, TOXIC]
    )


def token_digest_columns() -> list[Column]:
    """Return columns for the token count and the digests of `token_ids` (as comma-separated decimals) and `decoded`."""
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model fitted on an 80% training split."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = LanguageModel.fit(docs.filter(~is_held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    scores = model.score(docs)
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded text."""
    tokenized = encode_and_decode(
        read_table(spark, data_dir, "documents"), Vocabulary.load(rank_file)
    )
    return tokenized.select("doc_id", *token_digest_columns())


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its smallest document id."""
    return find_duplicate_clusters(read_table(spark, data_dir, "documents"))


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected license (null if none) and the ids of the matching license sentences."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    sentences = F.array_join("sentence_ids", " ").alias("sentence_ids")
    return scanned.select(
        "doc_id",
        "license",
        F.size("licenses").alias("n_licenses"),
        sentences,
        "n_unknown_sentences",
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix 150% of the corpus size, using each source at most twice."""
    mix = mix_sources(
        read_table(spark, data_dir, "documents"),
        cyclic_weights,
        carry=["doc_id", "text"],
    )
    return mix.packed_usage().drop("text")


def flag_toxic_documents(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Return a toxicity flag and the classifier chain's probabilities for each document."""
    scored = fit_toxicity(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id",
        (F.col(f"p_{TOXIC}") >= threshold).alias(TOXIC),
        f"p_{TOXIC}",
        f"p_{SPAM}",
    )


def screen_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base quality rules and the outlier check."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def search_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top `k` matches by inner product for each embedding whose id is a multiple of `query_every`.

    Vectors are quantised in steps of 1/256.
    """
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise_vector("embedding", 256).alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % query_every == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_inner_products(queries, vectors, k)
