import itertools
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyroom.llm.repeat_search import split_into_pieces, find_repeated_spans
from tallyroom.llm.repeats import remove_repeats
from tallyroom.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.brute_force import repeated_byte_masks
from tests.llm.corpus import numbered, generate_text


def assert_valid_suffix_array(symbols: list[int]) -> None:
    suffix_array = build_suffix_array(np.array(symbols, int))
    assert suffix_array == sorted(
        range(len(symbols)), key=lambda offset: symbols[offset:]
    )
    expected_lcp = [
        len(os.path.commonprefix([symbols[a:], symbols[b:]]))
        for a, b in itertools.pairwise(suffix_array)
    ]
    assert build_lcp_array(np.array(symbols, int), suffix_array)[1:] == expected_lcp


def test_suffix_array_is_valid_for_all_short_strings():
    for size in range(8):
        for symbols in itertools.product(range(3), repeat=size):
            assert_valid_suffix_array(list(symbols))


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 3), max_size=60),
    st.integers(1, 6),
    st.lists(st.integers(0, 3), max_size=20),
)
def test_suffix_array_is_valid_for_periodic_strings(period, repetitions, suffix):
    assert_valid_suffix_array(period * repetitions + suffix)


@pytest.mark.parametrize("width", [1, 2, 9, 17, 40, 150])
def test_per_bucket_search_finds_all_repeats(width):
    rng = random.Random(width)
    phrases = [bytes(rng.choices(b"ab \0", k=rng.randint(1, width))) for _ in range(12)]
    texts = [b"".join(rng.choices(phrases, k=rng.randrange(14))) for _ in range(40)]
    texts.append(b"ab" * 3 * width)
    pieces = [
        (doc_id, piece)
        for doc_id, doc_pieces in enumerate(split_into_pieces(texts, width))
        for piece in doc_pieces
    ]
    masks = [np.zeros(len(text), bool) for text in texts]
    for bucket in {piece.bucket for _, piece in pieces}:
        shard = np.array(
            [(doc_id, *piece[:4]) for doc_id, piece in pieces if piece.bucket == bucket]
        )
        contents = [
            texts[doc_id][offset : offset + size]
            for doc_id, offset, size, _, _ in shard
        ]
        for piece_index, start, end in zip(
            *find_repeated_spans(contents, shard[:, 3], shard[:, 4], width)
        ):
            doc_id, offset, size, _, repetitions = shard[piece_index]
            masks[doc_id][
                offset + start : offset + (repetitions - 1) * (size - width + 1) + end
            ] = True
    assert all(map(np.array_equal, masks, repeated_byte_masks(texts, width)))


def test_periodic_text_splits_into_few_pieces():
    (pieces,) = split_into_pieces([b"ha " * 100_000], 400)
    assert len(pieces) < 20
    assert sum(piece.times * (piece.size - 399) for piece in pieces) == 300_000 - 399


def test_repeat_must_reach_min_length_within_one_document(spark):
    passage, short, split = (
        generate_text(seed, 200).encode("ascii", "ignore").decode() for seed in range(3)
    )
    texts = [
        f"<{passage[:400]}>",
        f"[{passage[:400]}]",
        f"<{short[:399]}>",
        f"[{short[:399]}]",
    ]
    texts += [split[:600], split[:300], split[300:600], "x" * 400, "y" * 401]
    rows = sorted(remove_repeats(numbered(spark, texts)).collect())
    assert [row.removed for row in rows] == [
        [(1, 401)],
        [(1, 401)],
        *[[]] * 6,
        [(0, 401)],
    ]
    assert [row.kept.decode() for row in rows] == ["<>", "[]", *texts[2:8], ""]


def test_splitting_skewed_buckets_preserves_results(spark, as_if_large):
    rng = random.Random(3)
    shared_text = generate_text(0, 40)
    excerpts = [
        shared_text[rng.randrange(90) : -rng.randrange(1, 90)] for _ in range(90)
    ]
    texts = [
        generate_text(n % 25, 12) + excerpt + generate_text(n % 31, 9)
        for n, excerpt in enumerate(excerpts)
    ]
    rows = sorted(
        remove_repeats(
            numbered(spark, texts), min_bytes=100, max_bucket_pieces=2
        ).collect()
    )
    for row, text, mask in zip(
        rows, texts, repeated_byte_masks([text.encode() for text in texts], 100)
    ):
        assert row.kept == np.frombuffer(text.encode(), np.uint8)[~mask].tobytes()
