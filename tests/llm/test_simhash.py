import random

import numpy as np
import pytest

from tallyroom.llm.covering import (
    compute_nearest_anchors,
    find_near_duplicate_edges,
    compute_syndromes,
)
from tallyroom.llm.simhash import compute_fingerprint, remove_near_duplicates
from tests.llm import brute_force
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, make_dataframe, collect_tuples


def test_multi_block_fingerprint_matches_brute_force():
    for text in (generate_text(1, 120_000), "la " * 120_000):
        assert compute_fingerprint(text.encode()) % 2**64 == brute_force.simhash(text)


def test_every_value_is_within_one_bit_of_its_anchor():
    values = np.random.default_rng(0).integers(2**64, size=5000, dtype=np.uint64)
    anchors = compute_nearest_anchors(values)
    assert not compute_syndromes(anchors).any()
    assert np.bitwise_count(values ^ anchors).max() == 1


def build_and_verify_links(
    spark, max_distance: int, **options
) -> tuple[list, list, list]:
    """Verify edges for random walks and a dense cluster, and return the fingerprints, edges and brute-force pairs."""
    rng = random.Random(max_distance)
    values = {0, 1 << 63, 2**64 - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
            values.add(value)
    values.update(bits << 20 for bits in range(256))
    fingerprints = np.array(list(values), np.uint64).view(np.int64).tolist()

    edges = collect_tuples(
        find_near_duplicate_edges(
            make_dataframe(spark, "fingerprint bigint", zip(fingerprints)),
            max_distance,
            **options,
        )
    )
    pairs = brute_force.find_near_duplicate_pairs(fingerprints, max_distance)
    assert set(map(frozenset, edges)) <= set(map(frozenset, pairs))
    assert brute_force.connected_components(
        fingerprints, edges
    ) == brute_force.connected_components(fingerprints, pairs)
    return fingerprints, edges, pairs


@pytest.mark.parametrize("max_distance", [1, 2])
def test_sparse_edges_yield_same_components_as_all_pairs(spark, max_distance):
    fingerprints, edges, pairs = build_and_verify_links(spark, max_distance)
    assert len(edges) < len(fingerprints) < len(pairs)


def test_splitting_skewed_cells_does_not_drop_or_duplicate_edges(spark):
    _, edges, _ = build_and_verify_links(spark, 2, max_visitors=100)
    assert len(edges) == len(set(edges))


def test_keeps_one_row_per_near_duplicate_group(spark, as_if_large):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    null_id_text = generate_text(3, 50)
    docs = [
        (None, text),
        (5, text + " More."),
        (5, text + " More."),
        (7, text),
        (5, other_text),
        (None, null_id_text),
    ]
    docs += [(8, None), (9, " "), *((n, other_text) for n in range(10, 300))]
    deduplicated = remove_near_duplicates(
        make_dataframe(spark, "doc_id bigint, text string", docs)
    )
    assert_same_rows(
        deduplicated,
        [(5, text + " More."), (5, other_text), (None, null_id_text), (8, None)],
    )
