"""Mix data sources to target weights in fixed-length token blocks, using words as tokens.

Each source's documents are concatenated in pseudorandom order and split into blocks. Every output shard samples a
block count per source, its slots select blocks through a permutation of the source's block indices, and blocks are
joined to slots by index. No step moves a whole source to one partition: offsets are computed in hash buckets
("lanes") of bounded size, and the join is keyed by block.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mendwood.functions.quoting import identifier
from mendwood.llm.mix_schedule import MixSchedule, allocate_capped_shares
from mendwood.llm.words import WHITESPACE_PATTERN, WORD_PATTERN, let, split_words
from mendwood.local import broadcast_if_small, collect_at_most, create_local_dataframe
from mendwood.operators.carry import RUNNING_SUM, exclusive_prefix_scan
from mendwood.workspace import checkpoint, ship_package, materialize

MAX_SOURCES = 1_000_000
LANE_DOCUMENTS = 2_000
SLOT_SCHEMA = (
    "shard long, slot long, source_no long, epoch long, block long, length long"
)
SOURCE_SCHEMA = (
    "source string, source_no long, source_size long, target double, n_lanes long"
)

# Weights keyed by source name, or a function mapping the sorted names (by code point, null last) to their weights.
Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixSettings:
    """Mix configuration. `budget` is a multiple of the corpus token count; each source is capped at `max_epochs`."""

    budget: float = 1.5
    max_epochs: float = 2.0
    block_length: int = 2048
    shard_blocks: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a data mix.

    Attributes:
        rows: input rows keyed by `row_no`, with their passthrough columns (`carried`), source `name` and `size`.
        sources: one row per source with its number, size and target.
        placed: the starting token `offset` of each non-empty row within its source.
        slots: the block assigned to each slot of each shard.
        block_length: the number of tokens in a full block.
    """

    rows: DataFrame
    sources: DataFrame
    placed: DataFrame
    slots: DataFrame
    block_length: int

    def _segments(self) -> Column:
        """Return a document's token range [`first`, `end`) for each `block` it overlaps."""
        length = self.block_length
        return F.expr(f"""transform(
            sequence(offset DIV {length}, (offset + size - 1) DIV {length}),
            block -> struct(
                block,
                greatest(block * {length} - offset, 0) AS first,
                least((block + 1) * {length} - offset, size) AS end))""")

    def _ranges(self) -> DataFrame:
        """Return the sampled token `ranges` for each `row_no`, sorted by epoch and position."""
        slot_end = (
            F.col("block") * self.block_length + F.col("length") - F.col("offset")
        )
        return (
            self.placed.select("*", F.inline(self._segments()))
            .join(self.slots, ["source_no", "block"])
            .withColumn("end", F.least("end", slot_end))
            .filter(F.col("first") < F.col("end"))
            .groupBy("row_no")
            .agg(
                F.sort_array(F.collect_list(F.struct("epoch", "first", "end"))).alias(
                    "ranges"
                )
            )
        )

    def _filled_slots(self) -> DataFrame:
        """Return the slots with their `source`, `tokens` and the row `spans` within the untruncated block.

        Tokens pass through the shuffle as space-delimited strings, which are far smaller than arrays of short strings.
        """

        def build_segments(words: Column) -> Column:
            return F.transform(
                self._segments(),
                lambda span: span.withField(
                    "words", F.array_join(_within(words, span), " ")
                ),
            )

        start = F.col("offset") - F.col("block") * self.block_length
        span = F.struct(
            "row_no",
            (start + F.col("first")).alias("first"),
            (start + F.col("end")).alias("end"),
        )
        sorted_segments = F.sort_array(
            F.collect_list(F.struct("offset", span.alias("span"), "words"))
        )
        packed_blocks = (
            self.placed.join(
                self.rows.select(
                    "row_no", F.col("name").alias("source"), "carried.text"
                ),
                "row_no",
            )
            .select(
                "row_no",
                "source",
                "source_no",
                "offset",
                F.inline(let(split_words("text"), build_segments)),
            )
            .groupBy("source_no", "block")
            .agg(F.first("source").alias("source"), sorted_segments.alias("pieces"))
        )
        tokens = F.slice(
            F.split(F.array_join("pieces.words", " "), " "),
            1,
            F.col("length").cast("int"),
        )
        slot_blocks = self.slots.join(packed_blocks, ["source_no", "block"])
        return slot_blocks.withColumns(
            {"tokens": tokens, "spans": F.col("pieces.span")}
        ).drop("pieces")

    def _usage(self, sampled_counts: DataFrame) -> DataFrame:
        usage_cols = ("size", "source_size", "target", "taken")
        passthrough_cols = [
            name
            for name in self.rows.schema["carried"].dataType.names
            if name not in usage_cols
        ]
        return (
            _join_sources(
                self.rows.join(sampled_counts, "row_no", "left"), self.sources
            )
            .withColumn("taken", F.coalesce("taken", F.lit(0)))
            .select(
                *(F.col("carried")[name].alias(name) for name in passthrough_cols),
                *usage_cols,
            )
        )

    def usage(self) -> DataFrame:
        """Return the planned token usage of each input row.

        Includes the passthrough columns, `size`, `source_size`, the source's `target` and `taken` (tokens sampled).
        """
        return self._usage(
            self._ranges().select(
                "row_no", _count_tokens(F.col("ranges")).alias("taken")
            )
        )

    def packed_usage(self) -> DataFrame:
        """Like `usage`, but count `taken` from the packed blocks instead of the plan.

        The passthrough columns must include `text`.
        """
        spans = self._filled_slots().select(F.size("tokens").alias("n_tokens"), "spans")
        tokens_in_slot = F.greatest(
            F.least("end", "n_tokens") - F.col("first"), F.lit(0)
        )
        sampled_counts = (
            spans.select("n_tokens", F.inline("spans"))
            .groupBy("row_no")
            .agg(F.sum(tokens_in_slot).alias("taken"))
        )
        return self._usage(sampled_counts)

    def documents(self) -> DataFrame:
        """Return one row per sampled document and epoch, with the passthrough columns, which must include `text`.

        A document sampled in full is unchanged. Otherwise its text keeps only the words in the selected blocks.
        """
        ranges = F.col("ranges")
        text = F.col("carried.text")
        ranges_by_epoch = F.transform(
            F.array_distinct(ranges["epoch"]),
            lambda epoch: F.filter(ranges, lambda span: span["epoch"] == epoch),
        )
        words_with_whitespace = F.regexp_extract_all(
            text, F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
        )
        sampled_words = let(
            words_with_whitespace,
            lambda words: F.flatten(
                F.transform("one_pass", lambda span: _within(words, span))
            ),
        )
        sampled_text = F.when(
            _count_tokens(F.col("one_pass")) == F.col("size"), text
        ).otherwise(F.array_join(sampled_words, ""))
        epoch_rows = self.rows.join(self._ranges(), "row_no").withColumn(
            "one_pass", F.explode(ranges_by_epoch)
        )
        return epoch_rows.select(
            F.col("carried").withField("text", sampled_text).alias("carried")
        ).select("carried.*")

    def blocks(self) -> DataFrame:
        """Return the mix as packed blocks with `shard`, `slot`, `source`, `epoch`, `block` and `tokens`.

        The passthrough columns must include `text`. All blocks are full length except a source's final block and the
        block that completes its quota.
        """
        return self._filled_slots().select(
            "shard", "slot", "source", "epoch", "block", "tokens"
        )


def _within(words: Column, span: Column) -> Column:
    return F.slice(
        words,
        (span["first"] + 1).cast("int"),
        (span["end"] - span["first"]).cast("int"),
    )


def _count_tokens(ranges: Column) -> Column:
    return F.aggregate(
        ranges,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["first"],
    )


def _join_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    return rows.join(F.broadcast(sources), F.col("name").eqNullSafe(F.col("source")))


def _add_token_offsets(
    rows: DataFrame, sources: DataFrame, max_buckets: int
) -> DataFrame:
    """Compute each row's starting token `offset` in its source: its bucket's offset plus its offset in the bucket."""
    bucket_keys = ["source_no", "position"]
    bucketed_rows = _join_sources(rows.filter(F.col("size") > 0), sources).withColumn(
        "position", F.pmod("order", "n_lanes")
    )
    bucket_sizes = bucketed_rows.groupBy(*bucket_keys).agg(F.sum("size").alias("value"))
    prefix_sums = exclusive_prefix_scan(
        bucket_sizes, ["source_no"], max_buckets - 1, RUNNING_SUM
    )
    bucket_offsets = broadcast_if_small(
        checkpoint(
            prefix_sums.select(*bucket_keys, F.col("carried").alias("lane_offset"))
        )
    )
    running_total = F.sum("size").over(
        Window.partitionBy(*bucket_keys).orderBy("order", "row_no")
    )
    offset = F.col("lane_offset") + running_total - F.col("size")
    return bucketed_rows.join(bucket_offsets, bucket_keys).select(
        "row_no", "source_no", "size", offset.alias("offset")
    )


def _generate_slots(docs: DataFrame, schedule: MixSchedule) -> DataFrame:
    def generate_slot_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                yield pa.record_batch(schedule.slots(shard))

    ship_package(docs.sparkSession)
    return docs.sparkSession.range(schedule.n_shards).mapInArrow(
        generate_slot_batches, SLOT_SCHEMA
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    settings: MixSettings = MixSettings(),
    carry: Sequence[str] | None = None,
) -> MixPlan:
    """Plan a weighted mix of `docs`, which must have `doc_id`, `text` and `source` columns.

    `carry` lists the columns to pass through to the output (all by default). The token budget is allocated by weight;
    a source that would exceed `max_epochs` is capped and the excess is redistributed. Each source meets its target to
    the nearest token. The mix is deterministic given the rows and the seed.

    Null is treated as a separate source, and sources without a weight are not sampled. Null and blank texts have size
    0 and are never sampled; long texts span multiple blocks. Duplicate rows and rows with null or duplicate ids are
    separate documents. In `usage`, computed columns replace passthrough columns of the same name. Empty input produces
    an empty mix. Per-source totals and weights are held on the driver, so at most `MAX_SOURCES` sources are supported.
    """
    sized_docs = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row_no"),
            F.struct(*map(identifier, carry or docs.columns)).alias("carried"),
            F.col("source").cast("string").alias("name"),
            F.size(split_words("text")).cast("long").alias("size"),
            F.xxhash64(F.lit(settings.seed), "doc_id", "text").alias("order"),
        ),
        "sized-documents",
    )
    totals = sized_docs.groupBy("name").agg(
        F.sum("size").alias("size"), F.count("*").alias("n_rows")
    )
    totals = sorted(
        collect_at_most(totals, MAX_SOURCES, "sources"),
        key=lambda row: (row.name is None, row.name),
    )
    names = [row.name for row in totals]
    sizes = np.array([row.size for row in totals], np.int64)
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = allocate_capped_shares(
        source_weights, settings.max_epochs * sizes, settings.budget * sizes.sum()
    )
    n_buckets = [-(-row.n_rows // LANE_DOCUMENTS) for row in totals]
    source_rows = zip(
        names, range(len(names)), sizes.tolist(), targets.tolist(), n_buckets
    )
    sources = create_local_dataframe(docs.sparkSession, source_rows, SOURCE_SCHEMA)
    quotas = np.rint(targets).astype(np.int64)
    schedule = MixSchedule(
        sizes, quotas, settings.block_length, settings.shard_blocks, settings.seed
    )
    doc_offsets = _add_token_offsets(sized_docs, sources, max(n_buckets, default=1))
    return MixPlan(
        sized_docs,
        sources,
        doc_offsets,
        _generate_slots(docs, schedule),
        settings.block_length,
    )
