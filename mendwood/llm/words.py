"""Word tokenization on ASCII whitespace. Null text yields no words."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null `text` with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split `text` into an array of words."""
    return F.array_remove(F.split(null_to_empty(text), WHITESPACE_PATTERN), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it for every element of an array."""
    return F.transform(F.array(value), lambda x: body(x))[0]


class TokenizedTexts(NamedTuple):
    """A dictionary-encoded text batch: flattened `indices` into the `distinct` words, and per-text word counts."""

    distinct: pa.Array
    indices: np.ndarray
    n_words: np.ndarray


def tokenize_texts(texts: pa.Array) -> TokenizedTexts:
    """Tokenize and dictionary-encode a batch of texts within a task, so each distinct word can be processed once."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary
    indices = encoded.indices.to_numpy()
    is_word = indices != vocabulary.index("").as_py()
    offsets = tokens.offsets.to_numpy()
    n_words = np.diff(offsets - np.searchsorted(np.flatnonzero(~is_word), offsets))
    return TokenizedTexts(vocabulary, indices[is_word], n_words.astype(np.int64))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word, deterministic across machines."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(words))
