"""Byte-level BPE encoding and decoding of a corpus, each in one pass without a shuffle.

Each task pre-tokenizes its texts and runs every distinct piece in a batch through the transducer once. The Python
worker caches the transducer until it goes idle, so later tasks reuse the states already built.
"""

import base64
import gc
import os
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendwood.llm.batches import (
    sizes_to_offsets,
    build_list_array,
    prepare_text_tasks,
    slice_text_batch,
)
from mendwood.llm.bpe_transducer import Transducer
from mendwood.llm.utf8_stream import StreamDecoder
from mendwood.llm.words import null_to_empty

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization pattern used by the public 50k vocabularies. Tokens never cross piece boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_RANK_FILE_BYTES = 64 << 20
SLICE_BYTES = 4 << 20
IDLE_TIMEOUT_SECONDS = 10.0

_PENDING_RELEASES: list[threading.Timer] = []


@dataclass(frozen=True, repr=False)
class Vocabulary:
    """Rank file contents (one Base64 token and its rank per line) and the pre-tokenization pattern."""

    rank_lines: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a local rank file, defaulting to the multilingual vocabulary in TOKENIZER_DIR."""
        rank_file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        if rank_file.stat().st_size > MAX_RANK_FILE_BYTES:
            raise ValueError(f"{rank_file} is too large to be sent to every task.")
        vocabulary = cls(rank_file.read_bytes(), pattern)
        if sum(len(token) == 1 for token in vocabulary.ranks()) < 256:
            raise ValueError(
                f"{rank_file} is not byte-level: some bytes have no token."
            )
        return vocabulary

    def ranks(self) -> dict[bytes, int]:
        fields = self.rank_lines.split()
        return {
            base64.b64decode(token): int(rank)
            for token, rank in zip(fields[::2], fields[1::2], strict=True)
        }


class Codec:
    """Encodes and decodes Arrow columns inside a task."""

    def __init__(self, vocabulary: Vocabulary):
        ranks = vocabulary.ranks()
        self._split = regex.compile(vocabulary.pattern).findall
        self._transducer = Transducer(ranks)
        self._decoder = StreamDecoder(ranks)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pretokenized = [
            pa.array(self._split(text.as_py()), pa.large_binary()) for text in texts
        ]
        pieces = pa.concat_arrays(pretokenized).dictionary_encode()
        tokens, offsets = [], [0]
        for piece in pieces.dictionary.to_numpy(zero_copy_only=False):
            self._transducer.encode(piece, tokens)
            offsets.append(len(tokens))
        piece_tokens = build_list_array(
            np.array(tokens, np.int32), np.diff(offsets)
        ).take(pieces.indices)
        text_offsets = piece_tokens.offsets.take(
            sizes_to_offsets(np.array([len(row) for row in pretokenized]))
        )
        return pa.ListArray.from_arrays(text_offsets, piece_tokens.values)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = token_ids.values.fill_null(-1).to_numpy()
        offsets = token_ids.offsets.to_pylist()
        texts = (
            self._decoder.feed(ids[start:end]) + self._decoder.finish()
            for start, end in zip(offsets, offsets[1:])
        )
        return pa.array(texts, pa.string(), size=len(token_ids))

    def encode_in_slices(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        return (
            self.encode(texts[rows]) for rows in slice_text_batch(texts, SLICE_BYTES)
        )


@lru_cache(maxsize=1)
def codec_for(vocabulary: Vocabulary) -> Codec:
    return Codec(vocabulary)


def _release_codec() -> None:
    codec_for.cache_clear()
    # Transducer states form reference cycles, so force a garbage collection.
    gc.collect()


@contextmanager
def leased_codec(
    vocabulary: Vocabulary, idle_seconds: float = IDLE_TIMEOUT_SECONDS
) -> Iterator[Codec]:
    """Yield the worker's cached codec, evicting it unless it is leased again within `idle_seconds` of exit.

    Spark reuses workers for other jobs, so eviction frees the memory held by the transducer states.
    """
    while _PENDING_RELEASES:
        _PENDING_RELEASES.pop().cancel()
    try:
        yield codec_for(vocabulary)
    finally:
        _PENDING_RELEASES.append(
            release_timer := threading.Timer(idle_seconds, _release_codec)
        )
        release_timer.daemon = True
        release_timer.start()


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `token_ids` column by encoding the full `text`. Special tokens are not recognised.

    Null or empty text yields no tokens, and invalid UTF-8 is replaced with U+FFFD. Rows are encoded independently, so
    duplicates are preserved and empty input gives empty output. An existing `token_ids` column is overwritten; all
    other columns pass through.
    """
    prepare_text_tasks(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        with leased_codec(vocabulary) as codec:
            return pa.concat_arrays(codec.encode_in_slices(texts))

    return docs.withColumn(
        "token_ids", encode(F.make_valid_utf8(null_to_empty("text")))
    )


def decode_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `text` column by decoding `token_ids`.

    A null list decodes to an empty string. Null ids, unknown ids and invalid UTF-8 decode to U+FFFD.
    An existing `text` column is overwritten; all other columns pass through.
    """
    prepare_text_tasks(docs.sparkSession)

    @F.arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        with leased_codec(vocabulary) as codec:
            return codec.decode(token_ids)

    return docs.withColumn("text", decode(F.coalesce("token_ids", F.array())))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode each document in a single pass through the Python worker.

    Return `doc_id`, `token_ids` (as in `encode_texts`) and the `decoded` text. Other columns are dropped.
    """
    prepare_text_tasks(docs.sparkSession)

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with leased_codec(vocabulary) as codec:
            for chunk in (
                batch[rows]
                for batch in batches
                for rows in slice_text_batch(batch["text"], SLICE_BYTES)
            ):
                ids = codec.encode(chunk["text"])
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "token_ids": ids,
                        "decoded": codec.decode(ids),
                    }
                )

    texts_df = docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(null_to_empty("text")).alias("text"),
    )
    return texts_df.mapInArrow(
        round_trip, "doc_id long, token_ids array<int>, decoded string"
    )
