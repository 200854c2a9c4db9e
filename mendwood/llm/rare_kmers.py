"""Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): use a text's rarest k-mers to find near-duplicate candidates.

K-mers are ordered by document frequency. If two texts are near-duplicates, each lacks at most `max_edits` of the
other's k-mers, so their first `max_edits + 1` k-mers must overlap. Boilerplate sorts last and only matches texts that
contain little else. For counting, k-mers are shuffled as lists between text blocks and k-mer shards, so each k-mer
costs a few bytes per block, regardless of how many texts contain it.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mendwood.llm.batches import build_list_array, find_sorted_indices
from mendwood.llm.order_minhash import SimilaritySettings, extract_kmers

BLOCK_BYTES = 4 << 20
KMER_LIST_SCHEMA = "block long, shard long, kmers array<long>, counts array<long>"


def _pack_kmer_lists(
    block: np.ndarray, shard: np.ndarray, kmers: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack k-mers and their counts into one row per (block, shard). Either `block` or `shard` must be constant."""
    order = np.argsort(block + shard, kind="stable")
    _, starts, sizes = np.unique(
        (block + shard)[order], return_index=True, return_counts=True
    )
    list_columns = {
        "kmers": build_list_array(kmers[order], sizes),
        "counts": build_list_array(counts[order], sizes),
    }
    return pa.table(
        {"block": block[order[starts]], "shard": shard[order[starts]]} | list_columns
    )


def _unpack_kmer_lists(kmer_lists: pa.Table) -> list[np.ndarray]:
    """Flatten the output of `_pack_kmer_lists` into block, shard, k-mer and count arrays."""
    sizes = pc.list_value_length(kmer_lists["kmers"]).to_numpy()
    key_columns = [
        np.repeat(kmer_lists[name].to_numpy(), sizes) for name in ("block", "shard")
    ]
    return key_columns + [
        pc.list_flatten(kmer_lists[name]).to_numpy() for name in ("kmers", "counts")
    ]


def find_rarest_shared_kmers(
    texts: DataFrame, settings: SimilaritySettings, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row for each of a text's rarest k-mers, with the k-mer as `bucket` and all columns except `text`.

    `texts` must be materialized and deduplicated, and have a `node` column. K-mers unique to one text rank as the
    rarest but cannot match another text, so they produce no rows.
    """
    n_blocks = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1

    def count_in_block(key: tuple, block: pa.Table) -> pa.Table:
        labelled = extract_kmers(
            block["text"].combine_chunks(), settings.kmer_words
        ).labelled.view(np.int64)
        kmers, counts = np.unique(labelled, return_counts=True)
        return _pack_kmer_lists(
            np.full(len(kmers), key[0].as_py()), kmers % n_blocks, kmers, counts
        )

    def count_in_shard(kmer_lists: pa.Table) -> pa.Table:
        block, shard, kmers, counts = _unpack_kmer_lists(kmer_lists)
        _, kmer_ids = np.unique(kmers, return_inverse=True)
        totals = np.bincount(kmer_ids, counts).astype(np.int64)[kmer_ids]
        return _pack_kmer_lists(
            *(column[totals > 1] for column in (block, shard, kmers, totals))
        )

    def select_rarest(block: pa.Table, kmer_lists: pa.Table) -> pa.Table:
        kmers, (_, _, shared_kmers, totals) = extract_kmers(
            block["text"].combine_chunks(), settings.kmer_words
        ), _unpack_kmer_lists(kmer_lists)
        labelled = kmers.labelled.view(np.int64)
        sizes = np.diff(kmers.borders)
        order = np.argsort(shared_kmers)
        counts = np.append(totals[order], 1)[
            find_sorted_indices(shared_kmers[order], labelled)
        ]
        kmer_text_ids = np.repeat(np.arange(len(sizes)), sizes)
        in_prefix = (
            np.arange(len(kmer_text_ids)) - kmers.borders[kmer_text_ids]
            <= settings.max_edits(sizes)[kmer_text_ids]
        )
        rarest = np.lexsort((labelled, counts, kmer_text_ids))[in_prefix]
        rarest = rarest[counts[rarest] > 1]
        return (
            block.drop_columns(["text", "block"])
            .take(kmer_text_ids[rarest])
            .append_column("bucket", [labelled[rarest]])
        )

    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("node"), F.lit(n_blocks))
    ).groupBy("block")
    totals = (
        blocks.applyInArrow(count_in_block, KMER_LIST_SCHEMA)
        .groupBy("shard")
        .applyInArrow(count_in_shard, KMER_LIST_SCHEMA)
    )
    schema = StructType([*texts.drop("text").schema, StructField("bucket", LongType())])
    return blocks.cogroup(totals.groupBy("block")).applyInArrow(select_rarest, schema)
