"""Feature statistics: hash bucket contents, class separation and drift.

Frequent terms and common values are hot keys, so every operator aggregates within partitions first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendwood.functions.quoting import identifier, literal
from mendwood.local import create_local_dataframe
from mendwood.operators import terms
from mendwood.operators.cleaning import as_text
from mendwood.operators.features import explode_features
from mendwood.operators.terms import ALL_DOCUMENTS_BUCKET, corpus_total_sql
from mendwood.spec import TableSpec

ALL_CLASSES = "all"

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14
# Number of intermediate tasks per group that merge the per-partition sketches before the final merge.
MERGE_WIDTH = 64


def bucket_vocabulary(cleaned_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the distinct term count, occurrence count and most frequent term per text column and non-empty bucket."""
    counts = (
        terms.term_occurrences(cleaned_df, spec)
        .groupBy("text_column", "term")
        .agg(F.expr("count(*) AS n"))
    )
    hashed_df = terms.hash_terms(counts, F.array("term"), "vector", spec.n_buckets)
    return hashed_df.groupBy(
        "text_column", F.unwrap_udt("vector")["indices"][0].alias("bucket_no")
    ).agg(
        F.expr("count(*) AS n_distinct_terms"),
        F.expr("sum(n) AS n_occurrences"),
        F.expr("min(struct(-n AS rarity, term)).term AS top_term"),
        F.expr("max(n) AS top_occurrences"),
    )


def compute_bucket_impurity(
    term_counts_df: DataFrame, spec: TableSpec, classes: Sequence[str]
) -> DataFrame:
    """Return each non-empty bucket's row count per class and the Gini impurity before and after splitting on it."""
    in_bucket = [identifier(f"n_{name}") for name in classes]
    class_totals = [f"_all_{i}" for i in range(len(classes))]
    not_in_bucket = [
        f"({total} - {count})" for total, count in zip(class_totals, in_bucket)
    ]
    counts = (
        terms.explode_document_buckets(term_counts_df, spec, [spec.label])
        .groupBy("text_column", "bucket_no")
        .agg(
            *(
                F.expr(f"count_if({as_text(spec.label)} = {literal(name)}) AS {col}")
                for name, col in zip(classes, in_bucket)
            )
        )
        .selectExpr(
            "*",
            *(
                f"{corpus_total_sql(count)} AS {total}"
                for count, total in zip(in_bucket, class_totals)
            ),
        )
    )
    n_rows = f"({' + '.join(class_totals)})"
    gini_before = f"{_weighted_impurity(class_totals)} / {n_rows}"
    # A split never increases impurity, so clamp the result to guard against floating-point error.
    gini_after = f"least(({_weighted_impurity(in_bucket)} + {_weighted_impurity(not_in_bucket)}) / {n_rows}, {gini_before})"
    return counts.filter(f"bucket_no <> {ALL_DOCUMENTS_BUCKET}").selectExpr(
        "text_column",
        "bucket_no",
        *in_bucket,
        f"{gini_before} AS impurity_before",
        f"{gini_after} AS impurity_after",
    )


def _weighted_impurity(class_counts: Sequence[str]) -> str:
    """Return SQL for a group's Gini impurity multiplied by its row count, or 0 for an empty group."""
    n_rows = " + ".join(class_counts)
    sum_of_squares = " + ".join(f"pow({count}, 2)" for count in class_counts)
    return f"({n_rows} - coalesce(try_divide({sum_of_squares}, {n_rows}), 0))"


def compute_bucket_drift(
    baseline_df: DataFrame, feed_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return each bucket's document frequency in two term count DataFrames and the ratio of their smoothed rates."""
    doc_buckets = terms.explode_document_buckets(baseline_df, spec).selectExpr(
        "*", "false AS is_feed"
    )
    doc_buckets = doc_buckets.unionByName(
        terms.explode_document_buckets(feed_df, spec).selectExpr("*", "true AS is_feed")
    )
    counts = (
        terms.with_unused_buckets(doc_buckets, spec)
        .groupBy("text_column", "bucket_no")
        .agg(
            F.expr("count_if(NOT is_feed) AS base_docs"),
            F.expr("count_if(is_feed) AS feed_docs"),
        )
    )
    feed_rate, baseline_rate = (
        f"(({col} + 1) / ({corpus_total_sql(col)} + 1))"
        for col in ("feed_docs", "base_docs")
    )
    return counts.selectExpr(
        "*", f"{feed_rate} / {baseline_rate} AS drift_ratio"
    ).filter(f"bucket_no <> {ALL_DOCUMENTS_BUCKET}")


def summarize_slots(vectors: DataFrame, spec: TableSpec) -> DataFrame:
    """Return `n_rows`, `n_nonzero`, and the min, max and mean (including zeros) per class and feature slot.

    Only nonzero values are aggregated; the zeros are accounted for afterwards.
    """
    label_col = identifier(spec.label)
    nonzero_stats = (
        explode_features(vectors, spec, [spec.label])
        .filter("slot_value <> 0")
        .groupBy(label_col, "slot")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(slot_value) AS low"),
            F.expr("max(slot_value) AS high"),
            F.expr("sum(slot_value) AS total"),
        )
    )
    class_counts = vectors.groupBy(label_col).agg(F.expr("count(*) AS n_rows"))
    class_slots = class_counts.selectExpr(
        "*", f"explode(sequence(0, {spec.n_slots - 1})) AS slot"
    )
    implicit_zero = "IF(n = n_rows, NULL, 0D)"
    return class_slots.join(nonzero_stats, [spec.label, "slot"], "left").selectExpr(
        label_col,
        "slot",
        "n_rows",
        "coalesce(n, 0) AS n_nonzero",
        f"least(low, {implicit_zero}) AS min_value",
        f"greatest(high, {implicit_zero}) AS max_value",
        "coalesce(total, 0) / n_rows AS mean_value",
    )


def compute_bin_thresholds(
    cleaned_df: DataFrame,
    columns: Sequence[str],
    n_bins: int,
    relative_error: float = 0.0005,
) -> DataFrame:
    """Return the `cut_no / n_bins` quantile per `feature` and `cut_no`, with rank accurate to `relative_error`.

    `approxQuantile` merges per-partition summaries with a tree aggregation, whereas the SQL
    aggregate would send them all to a single task.
    """
    quantiles = cleaned_df.approxQuantile(
        list(columns), [cut_no / n_bins for cut_no in range(1, n_bins)], relative_error
    )
    threshold_rows = [
        (column, cut_no, threshold)
        for column, thresholds in zip(columns, quantiles)
        for cut_no, threshold in enumerate(thresholds, start=1)
    ]
    return create_local_dataframe(
        cleaned_df.sparkSession,
        threshold_rows,
        "feature string, cut_no int, threshold double",
    )


def estimate_vocabulary_size(cleaned_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count term occurrences and estimate distinct terms per text column and class, with an `ALL_CLASSES` rollup."""
    label_col = identifier(spec.label)
    # Hash terms first, because the HLL sketch ignores empty strings.
    sketches = (
        terms.term_occurrences(cleaned_df, spec, [spec.label])
        .withColumn("merger", F.expr(f"spark_partition_id() % {MERGE_WIDTH}"))
        .groupBy("text_column", label_col, "merger")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"hll_sketch_agg(xxhash64(term), {SKETCH_BITS}) AS sketch"),
        )
    )
    return (
        sketches.withColumn(
            spec.label,
            F.expr(f"explode(array({as_text(spec.label)}, '{ALL_CLASSES}'))"),
        )
        .groupBy("text_column", label_col)
        .agg(
            F.expr("sum(n) AS n_occurrences"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_terms"),
        )
        .withColumn("terms_per_bucket", F.expr(f"approx_terms / {spec.n_buckets}"))
    )


def find_frequent_terms(
    cleaned_df: DataFrame, spec: TableSpec, min_support: float = 0.002
) -> DataFrame:
    """Find all terms with relative frequency of at least `min_support` per text column and class.

    Terms below half of `min_support` are never returned. The frequent-items sketch has an error of at
    most 3.5 / `max_tracked` of all occurrences, which here is under a quarter of `min_support`.
    Only sketches are shuffled, never the vocabulary.
    """
    label_col = identifier(spec.label)
    max_tracked = int(16 / min_support)
    top_k = int(2 / min_support)
    sketches = (
        terms.term_occurrences(cleaned_df, spec, [spec.label])
        .withColumn("merger", F.expr(f"spark_partition_id() % {MERGE_WIDTH}"))
        .groupBy("text_column", label_col, "merger")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"approx_top_k_accumulate(term, {max_tracked}) AS sketch"),
        )
        .groupBy("text_column", label_col)
        .agg(
            F.expr("sum(n) AS group_occurrences"),
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        )
    )
    top_k_expr = (
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (term, approx_count)"
    )
    candidates_df = sketches.selectExpr(
        "text_column", label_col, top_k_expr, "group_occurrences"
    )
    return candidates_df.filter(
        f"approx_count >= {0.75 * min_support}D * group_occurrences"
    )
