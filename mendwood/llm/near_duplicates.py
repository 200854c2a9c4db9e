"""Near-duplicate document clustering using Order MinHash and banded alignment.

1. Exact duplicates share a fingerprint and are collapsed into a single node.
2. Nodes with the same sketch form a bucket. Buckets with the same minimum node are merged into a candidate group, so
   each text is shuffled a few times rather than once per sketch. Each task aligns only enough pairs in a group to
   connect the similar texts.
3. Groups too large for one task are split into slices. This resolves large sets of near duplicates, but not large
   sets of different texts that share a passage. If a split group still spans multiple clusters, its texts are
   rebucketed by their rarest k-mers, which loses no similar pair, and every pair of slices that could add an edge
   is compared.
4. The clusters are the connected components of the resulting graph.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendwood.functions.quoting import identifier
from mendwood.llm.batches import build_list_array, prepare_text_tasks, slice_text_batch
from mendwood.llm.components import NarrowTables, connected_components
from mendwood.llm.order_minhash import (
    SimilaritySettings,
    extract_kmers,
    compute_sketches,
    find_spanning_edges,
)
from mendwood.llm.rare_kmers import find_rarest_shared_kmers
from mendwood.llm.words import null_to_empty
from mendwood.workspace import materialize, materialize_and_clean_up

# Approximate number of texts per slice of a candidate group. Longer texts count once per `TEXT_BYTES` bytes.
TEXTS_PER_SLICE = 256
TEXT_BYTES = 8192
BATCH_BYTES = 1 << 20


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(null_to_empty("text"))


def _text_fingerprint() -> Column:
    """Return the 128-bit fingerprint of a row's text."""
    return F.substring(F.unhex(F.sha2(null_to_empty("text"), 256)), 1, 16).alias("node")


def _sketch_column(likeness: SimilaritySettings) -> Column:
    @F.arrow_udf("array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        kmer_batches = (
            extract_kmers(texts[batch_slice], likeness.kmer_words)
            for batch_slice in slice_text_batch(texts, BATCH_BYTES)
        )
        sketches = np.vstack(
            [compute_sketches(kmers, likeness) for kmers in kmer_batches]
        )
        return build_list_array(
            sketches.ravel(), np.full(len(texts), likeness.n_sketches)
        )

    return sketch(_valid_utf8_text()).alias("sketches")


def _build_candidate_groups(buckets: DataFrame, tables: NarrowTables) -> DataFrame:
    """Return the members of multi-cluster buckets, deduplicated per `leader` (the bucket's minimum cluster root)."""
    leaders = buckets.groupBy("bucket").agg(
        F.min("root").alias("leader"), F.max("root").alias("last")
    )
    multi_cluster_buckets = tables.lookup(
        leaders.filter(F.col("leader") != F.col("last")).drop("last")
    )
    return tables.compact(
        buckets.join(multi_cluster_buckets, "bucket")
        .select("leader", "node", "root", "weight")
        .distinct(),
        "cells",
    )


def _slice_number(n_slices: Column | str) -> Column:
    return F.pmod(F.xxhash64("leader", "node"), n_slices)


def _link_similar_members(
    members: DataFrame, texts: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    """Return edges between the clusters of similar members within each (`leader`, `part`) group."""

    def find_edges(group: pa.Table) -> pa.Table:
        group = group.sort_by("root").combine_chunks()
        kmers = extract_kmers(group["text"].chunk(0), likeness.kmer_words)
        cluster_ids = group["root"].chunk(0).dictionary_encode().indices.to_numpy()
        pairs = np.array(
            list(find_spanning_edges(kmers, cluster_ids, likeness)), np.int64
        ).reshape(-1, 2)
        return pa.table(
            {
                "node": group["root"].take(pairs[:, 0]),
                "other": group["root"].take(pairs[:, 1]),
            }
        )

    grouped_members = (
        members.join(texts, "node")
        .select("leader", "part", "root", "text")
        .groupBy("leader", "part")
    )
    return grouped_members.applyInArrow(find_edges, "node binary, other binary")


def _join_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        rows.drop("root")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )


def _build_slice_pairs(
    candidate_groups: DataFrame, slice_texts: int, tables: NarrowTables
) -> DataFrame:
    """Replicate group members into one `part` for each pair of slices that must be compared.

    A group's largest cluster gets dedicated slices, which do not need to be compared with each other.
    """
    cluster_weights = candidate_groups.groupBy("leader", "root").agg(
        F.sum("weight").alias("weight")
    )
    slice_counts = cluster_weights.groupBy("leader").agg(
        F.max(F.struct("weight", "root"))["root"].alias("largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / slice_texts).alias("n_mixed"),
        F.ceil(F.max("weight") / slice_texts).alias("n_pure"),
    )
    in_largest_cluster = F.col("root") == F.col("largest")
    n_mixed = F.col("n_mixed")
    slice_id = F.when(in_largest_cluster, n_mixed + _slice_number("n_pure")).otherwise(
        _slice_number(n_mixed)
    )
    n_partners = F.when(in_largest_cluster, n_mixed).otherwise(
        n_mixed + F.col("n_pure")
    )
    partner_slice_ids = F.explode(F.sequence(F.lit(0), n_partners - 1))
    slice_pairs = candidate_groups.join(
        tables.lookup(slice_counts), "leader"
    ).withColumn("partner", partner_slice_ids)
    return slice_pairs.withColumn(
        "part",
        F.shiftleft(F.least(slice_id, "partner"), 32) + F.greatest(slice_id, "partner"),
    )


def _find_node_roots(
    docs: DataFrame,
    rows: DataFrame,
    likeness: SimilaritySettings,
    slice_texts: int,
    tables: NarrowTables,
) -> DataFrame:
    """Map every non-root node to its `root`, the minimum node in its cluster."""
    nodes = tables.compact(
        rows.select("node", "weight", "sketches").distinct(), "nodes"
    )
    buckets = nodes.select(
        "node",
        F.col("node").alias("root"),
        "weight",
        F.explode("sketches").alias("bucket"),
    )
    candidate_groups = _build_candidate_groups(buckets, tables)
    candidates = tables.lookup(candidate_groups.select("node").distinct())
    texts = materialize(
        docs.select(_text_fingerprint(), _valid_utf8_text().alias("text"))
        .join(candidates, "node")
        .distinct(),
        "candidate-texts",
    )
    slice_counts = candidate_groups.groupBy("leader").agg(
        F.ceil(F.sum("weight") / slice_texts).alias("n_slices")
    )
    sized_groups = candidate_groups.join(tables.lookup(slice_counts), "leader")
    all_slice_ids = F.sequence(F.lit(0), F.col("n_slices") - 1)
    slice_ids = F.when(F.col("node") == F.col("leader"), all_slice_ids).otherwise(
        F.array(_slice_number("n_slices"))
    )
    roots = connected_components(
        _link_similar_members(
            sized_groups.withColumn("part", F.explode(slice_ids)), texts, likeness
        ),
        tables,
    )

    split_groups = materialize(
        _join_roots(sized_groups.filter(F.col("n_slices") > 1), roots), "cut-cells"
    )
    if split_groups.isEmpty():
        return roots
    unresolved_nodes = (
        _build_candidate_groups(
            split_groups.withColumnRenamed("leader", "bucket"), tables
        )
        .drop("leader")
        .distinct()
    )
    texts = materialize(texts.join(unresolved_nodes, "node"), "crowded-texts")
    candidate_groups = _build_candidate_groups(
        materialize(find_rarest_shared_kmers(texts, likeness), "rarest-kmers"), tables
    )
    slice_pairs = _build_slice_pairs(candidate_groups, slice_texts, tables)
    edges = materialize(
        _link_similar_members(slice_pairs, texts.select("node", "text"), likeness),
        "links",
    )
    return (
        roots if edges.isEmpty() else connected_components(edges.union(roots), tables)
    )


def _sketch_documents(docs: DataFrame, likeness: SimilaritySettings) -> DataFrame:
    """Materialize `doc_id`, `node`, `weight` and `sketches` for each document."""
    prepare_text_tasks(docs.sparkSession)
    weight = (1 + F.floor(F.octet_length(null_to_empty("text")) / TEXT_BYTES)).alias(
        "weight"
    )
    return materialize(
        docs.select("doc_id", _text_fingerprint(), weight, _sketch_column(likeness)),
        "sketches",
    )


def _cluster_documents(
    docs: DataFrame, rows: DataFrame, likeness: SimilaritySettings, slice_texts: int
) -> DataFrame:
    """Cluster the sketched `rows` of `docs`.

    Returns `doc_id`, `node`, `class_id`, `class_size` and `is_representative` for each row.
    """
    spark = docs.sparkSession
    tables = NarrowTables.for_rows(spark, rows.count() * likeness.n_sketches)
    roots = materialize_and_clean_up(
        spark,
        partial(_find_node_roots, docs, rows, likeness, slice_texts, tables),
        "roots",
    )
    doc_roots = _join_roots(rows.select("doc_id", "node"), roots)
    sort_key = F.struct(F.isnull("doc_id").alias("is_last"), "doc_id", "node")
    clusters = doc_roots.groupBy("root").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("class_size")
    )
    return doc_roots.join(tables.compact(clusters, "classes"), "root").select(
        "doc_id",
        "node",
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        (sort_key == F.col("first")).alias("is_representative"),
    )


def find_duplicate_clusters(
    docs: DataFrame,
    likeness: SimilaritySettings = SimilaritySettings(),
    slice_texts: int = TEXTS_PER_SLICE,
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns one row per input row with `doc_id`, `class_id`, `class_size` and `is_representative`. A cluster is a set
    of rows transitively connected by text similarity. Its id is its minimum `doc_id`, and the rows with that
    document's id and text are its representatives.

    Null, empty and blank texts form one cluster; a text shorter than a k-mer matches only texts with the same words.
    Texts are compared in full. Duplicate rows are counted separately, a null id represents a cluster only if it has no
    non-null id, and other columns are ignored. Empty input produces an empty result. `slice_texts` only limits task
    size.
    """
    return _cluster_documents(
        docs, _sketch_documents(docs, likeness), likeness, slice_texts
    ).drop("node")


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilaritySettings = SimilaritySettings(),
    slice_texts: int = TEXTS_PER_SLICE,
) -> DataFrame:
    """Keep one representative row per cluster (see `find_duplicate_clusters`), with all columns unchanged."""
    rows = _sketch_documents(docs, likeness)
    representatives = _cluster_documents(docs, rows, likeness, slice_texts).filter(
        "is_representative"
    )
    join_key = F.struct("doc_id", "node").alias("identity")
    representative_counts = NarrowTables.for_rows(
        docs.sparkSession, rows.count()
    ).lookup(representatives.groupBy(join_key).count())
    keyed_docs = docs.select(
        F.struct(*map(identifier, docs.columns)).alias("row"),
        "doc_id",
        _text_fingerprint(),
    )
    matched_docs = keyed_docs.select("row", join_key).join(
        representative_counts, "identity"
    )
    deduplicated_docs = (
        matched_docs.filter(F.col("count") > 1)
        .groupBy("identity")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return (
        matched_docs.filter(F.col("count") == 1)
        .select("row.*")
        .unionByName(deduplicated_docs.select("row.*"))
    )
