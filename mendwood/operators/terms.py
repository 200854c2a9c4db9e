"""Tokenize free text and compute hashed term counts and inverse document frequencies."""

from collections.abc import Callable, Sequence

from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwood.functions import text
from mendwood.functions.quoting import identifier, literal
from mendwood.operators.word_lists import remove_listed_words
from mendwood.spec import Kind, TableSpec

# Sentinel bucket added to every document, so the same aggregation also yields the total document count.
ALL_DOCUMENTS_BUCKET = -1


def stop_words(spec: TableSpec) -> Sequence[str]:
    return (
        StopWordsRemover.loadDefaultStopWords("english")
        if spec.stop_words is None
        else spec.stop_words
    )


def _remove_stop_words(spark: SparkSession, tokens_sql: str, spec: TableSpec) -> Column:
    if spec.stop_table is None:
        return F.expr(text.without_stop_words(tokens_sql, stop_words(spec)))
    return remove_listed_words(F.expr(tokens_sql), spark.read.parquet(spec.stop_table))


def counts_column(text_column: str) -> str:
    """Return the name of the vector column that `count_terms` adds for a text column."""
    return f"{text_column}_counts"


def _unpivot_text_columns(
    df: DataFrame,
    spec: TableSpec,
    keep_cols: Sequence[str],
    value_fn: Callable[[str], str],
    output_col: str,
) -> DataFrame:
    """Unpivot to one row per input row and `text_column`, with the expression from `value_fn` as `output_col`."""
    text_cols = spec.of_kind(Kind.TEXT)
    stack_args = ", ".join(f"{literal(name)}, {value_fn(name)}" for name in text_cols)
    return df.selectExpr(
        *map(identifier, keep_cols),
        f"stack({len(text_cols)}, {stack_args}) AS (text_column, {output_col})",
    )


def tokenize(
    df: DataFrame, spec: TableSpec, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return `keep_cols` and the `tokens` array for each input row and non-null `text_column`."""
    texts_df = _unpivot_text_columns(df, spec, keep_cols, identifier, "_text").filter(
        "_text IS NOT NULL"
    )
    return texts_df.withColumn("tokens", F.expr(text.tokens("_text"))).drop("_text")


def remove_stop_words(tokenized_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add a `terms` column containing the `tokens` that are not stop words."""
    return tokenized_df.withColumn(
        "terms", _remove_stop_words(tokenized_df.sparkSession, "tokens", spec)
    )


def token_occurrences(
    df: DataFrame, spec: TableSpec, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per token with `keep_cols`, `text_column`, its position `token_no`, and `token`.

    Exploding the output of `tokenize` would make Spark tokenize each text twice, once just to filter out empty arrays.
    """
    explode_sql = f"posexplode({text.tokens('_text')}) AS (token_no, token)"
    return _unpivot_text_columns(df, spec, keep_cols, identifier, "_text").selectExpr(
        *map(identifier, keep_cols), "text_column", explode_sql
    )


def term_occurrences(
    df: DataFrame, spec: TableSpec, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return `token_occurrences` with stop words removed and `token` renamed to `term`."""
    tokens_df = token_occurrences(df, spec, keep_cols)
    if spec.stop_table is None:
        is_term = ~F.expr(text.is_stop_word("token", stop_words(spec)))
    else:
        is_term = F.size(_remove_stop_words(df.sparkSession, "array(token)", spec)) > 0
    return tokens_df.filter(is_term).withColumnRenamed("token", "term")


def hash_terms(
    df: DataFrame, terms: Column, output_col: str, n_buckets: int
) -> DataFrame:
    """Add `output_col`, a sparse vector counting the elements of the `terms` array per MurmurHash3 bucket.

    Spark SQL's `hash` handles a string's trailing bytes differently and would produce different buckets.
    """
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol=output_col, numFeatures=n_buckets
    )
    return hashing_tf.transform(df.withColumn("_terms", terms)).drop("_terms")


def count_terms(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Replace each text column with its hashed term counts, `<column>_counts`. No fitting is required."""
    text_cols = spec.of_kind(Kind.TEXT)
    for name in text_cols:
        terms = _remove_stop_words(df.sparkSession, text.tokens(identifier(name)), spec)
        df = hash_terms(df, terms, counts_column(name), spec.n_buckets)
    return df.drop(*text_cols)


def unpack_counts(counts_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Unwrap the vectors from `count_terms` into structs so that SQL can read their `indices` and `values`."""
    vector_cols = map(counts_column, spec.of_kind(Kind.TEXT))
    return counts_df.withColumns(
        {name: F.unwrap_udt(identifier(name)) for name in vector_cols}
    )


def explode_bucket_counts(
    counts_df: DataFrame, spec: TableSpec, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode the vectors from `count_terms` into rows of `keep_cols`, `text_column`, `bucket_no` and `term_count`."""
    unpivoted_df = _unpivot_text_columns(
        unpack_counts(counts_df, spec),
        spec,
        keep_cols,
        lambda name: identifier(counts_column(name)),
        "_counts",
    )
    explode_sql = "inline(arrays_zip(_counts.indices, CAST(_counts.values AS ARRAY<INT>))) AS (bucket_no, term_count)"
    return unpivoted_df.selectExpr(
        *map(identifier, keep_cols), "text_column", explode_sql
    )


def explode_document_buckets(
    counts_df: DataFrame, spec: TableSpec, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per document, `text_column` and non-empty `bucket_no`, including `ALL_DOCUMENTS_BUCKET`.

    Each row has a `doc_freq` of 1, so raw and pre-aggregated rows can be summed together.
    """
    unpivoted_df = _unpivot_text_columns(
        unpack_counts(counts_df, spec),
        spec,
        keep_cols,
        lambda name: identifier(counts_column(name)),
        "_counts",
    )
    explode_sql = (
        f"explode(concat(array({ALL_DOCUMENTS_BUCKET}), _counts.indices)) AS bucket_no"
    )
    return unpivoted_df.selectExpr(
        *map(identifier, keep_cols), "text_column", explode_sql, "1L AS doc_freq"
    )


def with_unused_buckets(doc_freq_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Append a row with a `doc_freq` of 0 for every bucket, so that unused buckets still appear in aggregates."""
    column_literals = ", ".join(map(literal, spec.of_kind(Kind.TEXT)))
    all_buckets_df = doc_freq_df.sparkSession.range(
        ALL_DOCUMENTS_BUCKET, spec.n_buckets, numPartitions=1
    ).selectExpr(
        f"explode(array({column_literals})) AS text_column",
        "CAST(id AS INT) AS bucket_no",
        "0L AS doc_freq",
    )
    return doc_freq_df.unionByName(all_buckets_df, allowMissingColumns=True)


def corpus_total_sql(count_sql: str) -> str:
    """Build a SQL window expression that gives every bucket's row the `ALL_DOCUMENTS_BUCKET` value of `count_sql`."""
    return f"max(IF(bucket_no = {ALL_DOCUMENTS_BUCKET}, {count_sql}, 0)) OVER (PARTITION BY text_column)"


def idf_weights(doc_freq_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute `n_docs`, `doc_freq` and `idf` per column and bucket from raw or summed `explode_document_buckets`."""
    totals_df = (
        with_unused_buckets(doc_freq_df, spec)
        .groupBy("text_column", "bucket_no")
        .agg(F.expr("sum(doc_freq) AS doc_freq"))
    )
    return (
        totals_df.selectExpr(
            "text_column",
            "bucket_no",
            f"{corpus_total_sql('doc_freq')} AS n_docs",
            "doc_freq",
        )
        .filter(f"bucket_no <> {ALL_DOCUMENTS_BUCKET}")
        .withColumn("idf", F.expr("ln((n_docs + 1) / (doc_freq + 1))"))
    )


def tf_idf(
    counts_df: DataFrame, spec: TableSpec, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Fit IDF on `counts_df` and return each nonzero `weight` with `keep_cols`, `text_column` and `bucket_no`."""
    # Safe to broadcast: one row per text column and bucket, regardless of input size.
    idf_df = F.broadcast(
        idf_weights(explode_document_buckets(counts_df, spec), spec).filter("idf <> 0")
    )
    joined_df = explode_bucket_counts(counts_df, spec, keep_cols).join(
        idf_df, ["text_column", "bucket_no"]
    )
    return joined_df.selectExpr(
        *map(identifier, keep_cols),
        "text_column",
        "bucket_no",
        "term_count * idf AS weight",
    )
