from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyroom.llm.byte_bpe import BytePairCodec
from tallyroom.llm.encoding import decode_documents, encode_documents
from tallyroom.llm.queries import BYTE_VOCABULARY
from tallyroom.llm.tasks import get_vocabulary_path
from tests.llm.brute_force import byte_pair_encoding
from tests.llm.corpus import numbered, generate_text
from tests.support import make_dataframe

EDGE_CASE_TEXT_STRATEGY = st.text(" \n\t'sltrevd1é.😀\x1c\x85", max_size=120)


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec(Path(get_vocabulary_path(BYTE_VOCABULARY)).read_bytes())


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    EDGE_CASE_TEXT_STRATEGY | st.text(st.characters(exclude_categories=["Cs", "Cn"]))
)
def test_token_ids_match_tiktoken(codec, text):
    ids = memoryview(codec.encode(codec.pre_tokens(text))).cast("i").tolist()
    assert ids == byte_pair_encoding().encode_ordinary(text)


@settings(deadline=None, database=None, derandomize=True, max_examples=1000)
@given(EDGE_CASE_TEXT_STRATEGY, st.integers(1, 20), st.integers(0, 12))
def test_stitched_pre_tokens_match_unchunked_for_any_size_and_overlap(
    codec, text, size, overlap
):
    starts = range(0, len(text), size)
    chunk_boundaries = [
        [
            start + offset
            for offset in codec.boundaries(text[start : start + size + overlap])
        ]
        for start in starts
    ]
    assert list(codec.stitch(text, chunk_boundaries)) == codec.pre_tokens(text)


def test_chunked_encoding_round_trips_long_documents(spark, as_if_large):
    texts = [
        generate_text(1, 400),
        generate_text(1, 400),
        "x" * 500 + " " * 300 + "😀" * 200 + "'ll",
        "short",
        "",
        None,
    ]
    vocabulary_path = get_vocabulary_path(BYTE_VOCABULARY)
    encoded = encode_documents(
        numbered(spark, texts), vocabulary_path, chunk_chars=64, overlap_chars=24
    )
    rows = sorted(decode_documents(encoded, vocabulary_path).collect())
    assert [row.ids for row in rows] == [
        byte_pair_encoding().encode_ordinary(text or "") for text in texts
    ]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]


def test_decoding_returns_raw_bytes_for_partial_character(spark):
    first_byte_id = byte_pair_encoding().encode_single_token(b"\xf0")
    encoded = make_dataframe(spark, "ids array<int>", [([first_byte_id],), (None,)])
    decoded = decode_documents(encoded, get_vocabulary_path(BYTE_VOCABULARY))
    assert [row.decoded for row in decoded.collect()] == [b"\xf0", b""]


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    # The text deliberately contains an invalid UTF-8 byte.
    docs = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    decoded = (
        encode_documents(docs, get_vocabulary_path(BYTE_VOCABULARY), round_trip=True)
        .collect()[0]
        .decoded
    )
    assert decoded.decode() == "a\N{REPLACEMENT CHARACTER}b"
