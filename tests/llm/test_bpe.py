import hashlib
import sys
import threading
import unicodedata
import weakref

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mendwood.llm import jobs
from mendwood.llm.bpe import (
    Vocabulary,
    codec_for,
    decode_tokens,
    encode_and_decode,
    encode_texts,
    leased_codec,
)
from mendwood.llm.bpe_transducer import Transducer
from mendwood.llm.utf8_stream import StreamDecoder
from mendwood.local import create_local_dataframe
from tests.helpers import explain_plan, sorted_rows
from tests.llm.corpus import documents, make_prose

BYTE_RANKS = {bytes([value]): value for value in range(256)}
ASSIGNED_CHARACTERS = st.characters(exclude_categories=("Cs", "Cn"))
# Synthetic invalid UTF-8: prefixes of a surrogate, an out-of-range code point and an overlong encoding.
INVALID_UTF8 = st.sampled_from([b"\xed\xa0", b"\xf4\x90", b"\xe0\x80"])


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def library_encode(vocabulary):
    ranks = vocabulary.ranks()
    encoding = tiktoken.Encoding(
        "own", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def merge_by_rank(piece, ranks):
    parts = [piece] if piece in ranks else [bytes([value]) for value in piece]
    while pairs := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, index = min(pairs)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return [ranks[part] for part in parts]


@settings(deadline=None, max_examples=300)
@given(
    tokens=st.lists(st.text("abc", min_size=2, max_size=4), unique=True, max_size=40),
    pieces=st.lists(st.text("abc", max_size=40)),
)
def test_transducer_matches_reference_bpe_with_cache_eviction(tokens, pieces):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, start=256)
    }
    transducer = Transducer(ranks, max_transitions=25)
    for piece in map(str.encode, pieces):
        transducer.encode(piece, output := [])
        assert output == merge_by_rank(piece, ranks)


def test_lookahead_and_transition_count_are_bounded_on_long_input(vocabulary):
    transducer = Transducer(vocabulary.ranks())
    transducer.encode(b"a" * 50_000 + b"thesis" * 20_000, [])
    assert transducer.lookahead() < 32 and transducer.n_transitions < 100


@settings(deadline=None)
@given(
    st.lists(
        st.text(ASSIGNED_CHARACTERS | st.sampled_from(" \n\t'se1\x1c\x85\xa0")),
        min_size=1,
    )
)
def test_codec_matches_tiktoken_and_round_trips(vocabulary, library_encode, texts):
    codec = codec_for(vocabulary)
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == [library_encode(text) for text in texts]
    assert codec.decode(token_ids).to_pylist() == texts


def test_tokenization_of_assigned_characters_matches_tiktoken(
    vocabulary, library_encode
):
    characters = (
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if not 0x3400 < code_point < 0xD700 and code_point < 0x20000
    )
    text = "".join(
        f"a{c}1 {c} "
        for c in characters
        if unicodedata.category(c) not in ("Cs", "Cn", "Co")
    )
    assert codec_for(vocabulary).encode(pa.array([text]))[0].as_py() == library_encode(
        text
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.binary(max_size=3) | st.text(max_size=2).map(str.encode) | INVALID_UTF8
    ),
    st.integers(1, 5),
)
def test_stream_decoder_matches_one_shot_decoding_for_any_chunk_size(parts, chunk_size):
    data = b"".join(parts)
    decoder = StreamDecoder(BYTE_RANKS)
    text = "".join(
        decoder.feed(list(data[start : start + chunk_size]))
        for start in range(0, len(data), chunk_size)
    )
    assert text + decoder.finish() == data.decode(errors="replace")


def test_codec_is_cached_between_leases_and_released_when_idle(vocabulary):
    released = threading.Event()
    with leased_codec(vocabulary, idle_seconds=0.5) as codec:
        weakref.finalize(codec, released.set)
    del codec
    with leased_codec(vocabulary, idle_seconds=0):
        assert not released.wait(1)
    assert released.wait(30)


def test_stream_decoder_emits_character_on_final_byte():
    decoder = StreamDecoder(BYTE_RANKS)
    assert [decoder.feed([byte]) for byte in "a€".encode()] == ["a", "", "", "€"]


def test_handles_edge_case_rows_and_conflicting_columns(
    spark, vocabulary, library_encode
):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "<|endoftext|> 🙂"),
        (3, "<|endoftext|> 🙂"),
        (4, make_prose(1, 200_000)),
    ]
    docs_df = documents(spark, rows).withColumns(
        {"token_ids": F.lit("x"), "decoded": F.lit(1)}
    )
    encoded_df = encode_texts(docs_df, vocabulary)
    expected = [
        (doc_id, library_encode(text or ""), text or "") for doc_id, text in rows
    ]
    assert (
        sorted_rows(
            decode_tokens(encoded_df, vocabulary).select("doc_id", "token_ids", "text")
        )
        == expected
    )
    assert sorted_rows(encode_and_decode(docs_df, vocabulary)) == expected
    assert encode_and_decode(docs_df.limit(0), vocabulary).count() == 0
    assert encode_texts(docs_df.limit(0), vocabulary).collect() == []


def test_decodes_null_and_unknown_token_ids(spark, vocabulary, library_encode):
    (token_id,) = library_encode("a")
    tokens_df = create_local_dataframe(
        spark,
        [(1, None), (2, [token_id, None, 10**8, -1])],
        "n int, token_ids array<int>",
    )
    assert sorted_rows(decode_tokens(tokens_df, vocabulary).select("n", "text")) == [
        (1, ""),
        (2, "a" + "�" * 3),
    ]


def test_job_matches_tiktoken_without_shuffle(spark, sample_dir, library_encode):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    encoded = [
        (doc["doc_id"], library_encode(doc["text"]), doc["text"]) for doc in docs
    ]
    result_df = jobs.tokenize_documents(spark, sample_dir)
    expected = [
        (doc_id, len(ids), hash_text(",".join(map(str, ids))), hash_text(text))
        for doc_id, ids, text in encoded
    ]
    assert sorted_rows(result_df) == sorted(expected)
    assert "Exchange" not in explain_plan(result_df)
