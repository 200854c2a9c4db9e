"""Fit an n-gram language model on a whole corpus, store it as a sharded Elias-Fano trie, and score texts with it.

The model uses interpolated absolute discounting (Ney, Essen and Kneser, 1994) over add-half smoothed unigrams, without
pruning. Shards have a fixed size, so their number grows with the corpus and no machine needs the whole model.

Texts are processed in blocks. Fitting shuffles each block's distinct n-gram windows and their counts to their shards.
Scoring shuffles the distinct windows as lookup requests, memory-maps each shard once to serve all blocks, and shuffles
the results back to the blocks. Only two bounded lists are broadcast to executors: ranked words and hot contexts.
"""

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwood.llm.batches import (
    find_sorted_indices,
    run_start_mask,
    slice_by_size,
    slice_text_batch,
)
from mendwood.llm.ngram_blocks import (
    MAX_RANKED_WORDS,
    N_SPECIAL_SYMBOLS,
    START,
    Vocabulary,
    Block,
    ShardRouter,
    extend_context_keys,
)
from mendwood.llm.ngram_trie import (
    CODEBOOK,
    Trie,
    quantise_backoff_weights,
    quantise_ngram_probabilities,
)
from mendwood.llm.parcels import (
    pack_varints,
    pack_sorted,
    unpack_varints,
    unpack_sorted,
)
from mendwood.sources import filesystem
from mendwood.workspace import (
    new_scratch_path,
    prompt_shuffle_cleanup,
    scratch_tables,
    ship_package,
    materialize,
)

MAX_HOT_CONTEXTS = 1 << 20
WINDOWS_PER_LOOKUP = 1 << 17
SUMMARY_FILE = "summary.npz"
BLOCK_SCHEMA = "doc_ids array<long>, sizes array<long>, parcels array<binary>"
SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class NgramSettings:
    """The n-gram order and discount (below 1). Shard and block sizes bound memory use and do not affect results."""

    order: int = 3
    discount: float = 0.75
    shard_tokens: int = 1 << 20
    block_bytes: int = 6 << 20


def _map_blocks(
    docs: DataFrame, vocab_bc: Broadcast, block_bytes: int, func: Callable, schema: str
) -> DataFrame:
    """Apply `func(block, doc_ids)` to each block of `docs`. It must return its output rows as a list of columns."""
    names = [field.split()[0] for field in schema.split(",")]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_text_batch(batch["text"], block_bytes):
                yield pa.record_batch(
                    func(
                        vocab_bc.value.block(batch["text"][rows]), batch["doc_id"][rows]
                    ),
                    names,
                )

    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).mapInArrow(process_batches, schema)


def _payload_schema_fields(n_fields: int) -> str:
    return ", ".join(f"parcel_{k} binary" for k in range(n_fields))


def _count_words(docs: DataFrame, settings: NgramSettings) -> DataFrame:
    def count_symbols(block: Block, _: pa.Array) -> list:
        return [block.symbols, np.bincount(block.stream, minlength=len(block.symbols))]

    unranked_vocab_bc = docs.sparkSession.sparkContext.broadcast(Vocabulary())
    partial_counts = _map_blocks(
        docs,
        unranked_vocab_bc,
        settings.block_bytes,
        count_symbols,
        "symbol long, n long",
    )
    token_counts = partial_counts.filter((F.col("symbol") != START) & (F.col("n") > 0))
    return materialize(
        token_counts.groupBy("symbol").agg(F.sum("n").alias("n")), "word-counts"
    )


def _collect_top_words(word_counts: DataFrame) -> tuple[pa.Table, int, int]:
    """Return up to `MAX_RANKED_WORDS` words by descending count, plus the total and distinct token counts."""
    # The histogram is small enough to collect: N tokens have fewer than sqrt(2 N) distinct counts.
    histogram = (
        word_counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    )
    counts = histogram["n"].to_numpy()
    n_words = histogram["count"].to_numpy()
    count_cutoff = int(counts[np.cumsum(n_words) > MAX_RANKED_WORDS].max(initial=0))
    top_words = word_counts.filter(
        (F.col("n") > count_cutoff) & (F.col("symbol") >= N_SPECIAL_SYMBOLS)
    ).toArrow()
    return (
        top_words.sort_by([("n", "descending"), ("symbol", "ascending")]),
        int(counts @ n_words),
        int(n_words.sum()),
    )


def _plan_shards(
    docs: DataFrame,
    vocab_bc: Broadcast,
    ranked_counts: np.ndarray,
    n_tokens: int,
    settings: NgramSettings,
) -> ShardRouter:
    """Build a router for the hot contexts that would skew a shard. At this stage it counts only hot successors.

    Every word in a hot context is itself hot, so only contexts made up of hot words are counted.
    """
    threshold = max(settings.shard_tokens // 8, n_tokens // MAX_HOT_CONTEXTS)
    n_hot_symbols = N_SPECIAL_SYMBOLS + int((ranked_counts > threshold).sum())

    def count_contexts(block: Block, _: pa.Array) -> list:
        is_hot = block.symbols < n_hot_symbols
        rows = np.arange(len(block.stream))
        keys = np.zeros(len(block.stream), np.int64)
        context_counts = [np.empty((3, 0), np.int64)]
        for k, column in enumerate(block.windows(settings.order)[:-1]):
            is_candidate = is_hot[column[rows]] & ((column[rows] != START) | (k == 0))
            rows = rows[is_candidate]
            parents = keys[is_candidate]
            keys = extend_context_keys(parents, block.symbols[column[rows]])
            order = np.argsort(keys)
            starts = np.flatnonzero(run_start_mask(keys[order]))
            context_counts.append(
                [
                    keys[order[starts]],
                    parents[order[starts]],
                    np.diff(starts, append=len(order)),
                ]
            )
        return list(np.hstack(context_counts))

    partial_counts = _map_blocks(
        docs,
        vocab_bc,
        settings.block_bytes,
        count_contexts,
        "key long, parent long, n long",
    )
    hot = (
        partial_counts.groupBy("key", "parent")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") > threshold)
        .toArrow()
    )
    keys, parents, counts = (column.to_numpy() for column in hot.sort_by("key").columns)
    hot_successors = np.bincount(
        find_sorted_indices(keys, parents) + 1, minlength=len(keys) + 1
    )[1:]
    return ShardRouter(
        n_tokens // settings.shard_tokens + 1, keys, counts, hot_successors
    )


def _build_shards(
    docs: DataFrame,
    vocab_bc: Broadcast,
    router: ShardRouter,
    uri: str,
    settings: NgramSettings,
) -> ShardRouter:
    """Write each shard's trie and return the router with complete successor counts for its hot contexts."""
    spark, order = docs.sparkSession, settings.order
    router_bc = spark.sparkContext.broadcast(router)

    def route_windows(block: Block, _: pa.Array) -> list:
        windows, counts, _ = block.distinct_windows(order)
        indices, shards, sizes = router_bc.value.deal(windows)
        return [
            shards,
            sizes,
            pack_varints(counts[indices], sizes),
            *pack_sorted([column[indices] for column in windows], sizes),
        ]

    def build_shard(key: tuple, shard_rows: pa.Table) -> pa.Table:
        _, sizes, counts, *windows = (
            column.combine_chunks() for column in shard_rows.drop_null().columns
        )
        sizes = sizes.to_numpy()
        windows_and_counts = unpack_sorted(windows, sizes), unpack_varints(
            counts, sizes
        )
        trie, hot_successors = Trie.build(
            *windows_and_counts, router_bc.value, settings.discount
        )
        trie.save(f"{uri}/{key[0].as_py()}.arrow")
        hot_indices = np.flatnonzero(hot_successors)
        return pa.table({"place": hot_indices, "n": hot_successors[hot_indices]})

    schema = f"shard long, size long, {_payload_schema_fields(order + 1)}"
    routed = _map_blocks(docs, vocab_bc, settings.block_bytes, route_windows, schema)
    all_shards = routed.unionByName(
        spark.range(router.n_shards).toDF("shard"), allowMissingColumns=True
    )
    totals = (
        all_shards.groupBy("shard")
        .applyInArrow(build_shard, "place long, n long")
        .groupBy("place")
        .sum("n")
        .toArrow()
    )
    hot_successors = router.hot_successors.copy()
    hot_successors[totals[0].to_numpy()] += totals[1].to_numpy()
    return replace(router, hot_successors=hot_successors)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted n-gram model, holding the location of its shards and corpus-level metadata."""

    uri: str
    settings: NgramSettings
    n_tokens: int
    n_distinct_tokens: int
    alphabet: Vocabulary
    router: ShardRouter

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        settings: NgramSettings = NgramSettings(),
        folder: str | None = None,
    ) -> "LanguageModel":
        """Count all n-grams in `docs` (`doc_id`, `text`) and save the model to a new `folder` shared by the executors.

        Each text is tokenized into words, with A-Z lowercased, plus an end token. Null text is treated as empty, and
        rows are not deduplicated. A model fitted on empty input has no known tokens and gives each token probability 1.
        """
        spark = docs.sparkSession
        ship_package(spark)
        folder = folder or new_scratch_path(spark, "language-model")
        if filesystem.glob_paths(spark, f"{folder}/*"):
            raise FileExistsError(f"{folder} is not empty.")
        filesystem.make_folder(spark, folder)
        uri = filesystem.uri(spark, folder)

        with prompt_shuffle_cleanup(spark), scratch_tables(spark):
            top_words, n_tokens, n_distinct = _collect_top_words(
                _count_words(docs, settings)
            )
            vocab_bc = spark.sparkContext.broadcast(
                Vocabulary(top_words["symbol"].to_numpy())
            )
            router = _plan_shards(
                docs, vocab_bc, top_words["n"].to_numpy(), n_tokens, settings
            )
            router = _build_shards(docs, vocab_bc, router, uri, settings)

        summary = io.BytesIO()
        np.savez(
            summary,
            totals=[n_tokens, n_distinct],
            ranked=vocab_bc.value.ranked,
            **vars(settings),
            **vars(router),
        )
        filesystem.write_new_file(spark, f"{folder}/{SUMMARY_FILE}", summary.getvalue())
        return cls(uri, settings, n_tokens, n_distinct, vocab_bc.value, router)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load the model that `fit` saved to `folder`."""
        saved = np.load(
            io.BytesIO(
                spark.read.format("binaryFile")
                .load(f"{folder}/{SUMMARY_FILE}")
                .first()
                .content
            )
        )
        settings = NgramSettings(
            **{name: saved[name].item() for name in vars(NgramSettings())}
        )
        router = ShardRouter(
            saved["n_shards"].item(),
            saved["hot_keys"],
            saved["hot_counts"],
            saved["hot_successors"],
        )
        n_tokens, n_distinct = saved["totals"].tolist()
        return cls(
            filesystem.uri(spark, folder),
            settings,
            n_tokens,
            n_distinct,
            Vocabulary(saved["ranked"]),
            router,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` and two log10 probabilities of the whole text for each row.

        `score` uses the full model, and `base_score` uses unigrams only. Null or empty text consists of just the end
        token. Duplicate rows and null ids are scored like any other row, extra columns are ignored, and empty input
        gives empty output.
        """
        spark = docs.sparkSession
        ship_package(spark)
        vocab_bc, router_bc = map(
            spark.sparkContext.broadcast, (self.alphabet, self.router)
        )
        scorer = _Scorer(
            self.uri,
            self.settings,
            self.n_tokens + 0.5 * (self.n_distinct_tokens + 1),
            router_bc,
        )
        packed = _map_blocks(
            docs, vocab_bc, self.settings.block_bytes, _pack_block, BLOCK_SCHEMA
        )
        blocks = materialize(
            packed.withColumn("block", F.monotonically_increasing_id()), "text-blocks"
        )
        routing_fields = "block long, shard long, size long"
        order = self.settings.order
        lookup_results = (
            blocks.mapInArrow(
                scorer.ask, f"{routing_fields}, {_payload_schema_fields(order)}"
            )
            .repartition("shard")
            .sortWithinPartitions("shard")
            .mapInArrow(
                scorer.answer,
                f"{routing_fields}, {_payload_schema_fields(2 * order - 1)}",
            )
        )
        cogrouped = blocks.groupBy("block").cogroup(lookup_results.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, responses: scorer.total(block, responses), SCORE_SCHEMA
        )


def _pack_block(block: Block, doc_ids: pa.Array) -> list:
    sizes = np.array([len(block.symbols), len(block.stream)])
    payloads = pack_varints(
        np.concatenate([np.diff(block.symbols, prepend=0), block.stream]), sizes
    )
    return [
        pa.ListArray.from_arrays([0, len(column)], column)
        for column in (doc_ids, pa.array(sizes), payloads)
    ]


def _unpack_block(row: pa.RecordBatch | pa.Table) -> Block:
    sizes = row["sizes"][0].values.to_numpy()
    deltas, stream = np.split(
        unpack_varints(row["parcels"][0].values, sizes), sizes[:1]
    )
    return Block(np.cumsum(deltas), stream.astype(np.int32))


def _build_routed_batch(
    block: np.ndarray, shard: np.ndarray, size: np.ndarray, payloads: list[pa.Array]
) -> pa.RecordBatch:
    payload_columns = {f"parcel_{k}": payload for k, payload in enumerate(payloads)}
    return pa.record_batch(
        {"block": block, "shard": shard, "size": size} | payload_columns
    )


@dataclass(frozen=True)
class _Scorer:
    """The three executor-side scoring steps. `smoothed_total` is the denominator of the unigram probabilities."""

    uri: str
    settings: NgramSettings
    smoothed_total: float
    router: Broadcast

    def ask(self, blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield lookup requests for each block's distinct windows, with one row per target shard."""
        for row in (
            batch.slice(index, 1) for batch in blocks for index in range(len(batch))
        ):
            windows, _, _ = _unpack_block(row).distinct_windows(self.settings.order)
            indices, shards, sizes = self.router.value.deal(windows)
            payloads = pack_sorted([column[indices] for column in windows], sizes)
            yield _build_routed_batch(
                np.repeat(row["block"], len(shards)), shards, sizes, payloads
            )

    def answer(self, requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Look up the requested windows in the shard tries, one chunk at a time. Requests arrive sorted by shard."""
        for batch in requests:
            blocks, shards, sizes = (column.to_numpy() for column in batch.columns[:3])
            for start, stop in pairwise(
                [*np.flatnonzero(run_start_mask(shards)), len(batch)]
            ):
                trie = Trie.open(f"{self.uri}/{shards[start]}.arrow")
                for chunk in slice_by_size(sizes[start:stop], WINDOWS_PER_LOOKUP):
                    rows = slice(start + chunk.start, start + chunk.stop)
                    results = trie.look_up(
                        unpack_sorted(batch[rows].columns[3:], sizes[rows])
                    )
                    payloads = [pack_varints(column, sizes[rows]) for column in results]
                    yield _build_routed_batch(
                        blocks[rows], shards[rows], sizes[rows], payloads
                    )

    def _answers_by_place(self, block: Block, responses: pa.Table) -> list[np.ndarray]:
        """Return lookup results for the window at each block position, using the router's counts for hot contexts."""
        router = self.router.value
        windows, window_counts, positions = block.distinct_windows(self.settings.order)
        indices, _, sizes = router.deal(windows)
        results = []
        for payloads in responses.sort_by("shard").columns[3:]:
            results.append(np.empty(len(indices), np.uint8 if results else np.int64))
            results[-1][indices] = unpack_varints(payloads.combine_chunks(), sizes)
        context_counts = np.empty(len(indices), np.int64)
        discount = self.settings.discount
        for k, (rows, hot_indices) in enumerate(router.hot_beginnings(windows)):
            counts = router.hot_counts[hot_indices]
            results[2 * k][rows] = (
                quantise_ngram_probabilities(counts, context_counts[rows], discount)
                if k
                else counts
            )
            results[2 * k + 1][rows] = quantise_backoff_weights(
                counts, router.hot_successors[hot_indices], discount
            )
            context_counts[rows] = counts
        window_by_position = np.empty(len(positions), np.int64)
        window_by_position[positions] = np.repeat(
            np.arange(len(window_counts)), window_counts
        )
        return [column[window_by_position] for column in results]

    def total(self, row: pa.Table, responses: pa.Table) -> pa.Table:
        """Score each text in a block. The window starting k positions before a token holds its length-k context."""
        block = _unpack_block(row)
        counts, *codes = self._answers_by_place(block, responses)
        probabilities = unigram_probabilities = (counts + 0.5) / self.smoothed_total
        for k, (backoff_codes, ngram_codes) in enumerate(
            zip(codes[::2], codes[1::2]), start=1
        ):
            probabilities = (
                CODEBOOK[np.roll(ngram_codes, k)]
                + CODEBOOK[np.roll(backoff_codes, k)] * probabilities
            )
        is_token = block.stream != START
        doc_starts = np.flatnonzero(~is_token)
        terms = {
            "n_tokens": 1,
            "n_known": counts > 0,
            "base_score": np.log10(unigram_probabilities),
            "score": np.log10(probabilities),
        }
        sums = {
            name: np.add.reduceat(np.where(is_token, term, 0), doc_starts)
            for name, term in terms.items()
        }
        return pa.table({"doc_id": row["doc_ids"][0].values} | sums)
