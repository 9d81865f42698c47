"""Hamming-distance similarity join on 64-bit fingerprints using anchor points (Afrati et al., 2014).

The anchors are the codewords of the length-63 Hamming code plus one free bit, which covers all fingerprints with
radius 1. Each fingerprint is therefore at most one bit from its nearest anchor, and any match within the threshold
is within threshold + 1 of that anchor. Fingerprints are replicated to all anchors in that radius, and each anchor
compares the replicas with the fingerprints it is nearest to. There are at most 64 of those, regardless of skew.

At a threshold of 2, a fingerprint is replicated to about 680 anchors. Anchors with the same bit prefix form a cell,
so a fingerprint is shuffled only once per cell (about 80 times) and replicated further inside the task.
Cells skewed by a cluster of near-duplicates are split on a longer prefix, repeatedly if needed.
"""

from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    explode,
    get,
    shiftright,
    shiftrightunsigned,
)

from tallyroom.functions.literals import literal_array
from tallyroom.llm.tasks import expand_ranges, sizes_to_offsets, ship_library
from tallyroom.operators.joins import lookup_join, union_all
from tallyroom.sources.scratch import materialize

COVERING_RADIUS = 1

# The cell prefix length is chosen to keep the expected number of replicas per cell within the target.
MIN_CELL_BITS, MAX_CELL_BITS = 12, 57
TARGET_ROWS_PER_CELL = 1 << 20

# A cell that exceeds the row limit is split by extending its prefix by _CELL_SPLIT_BITS.
MAX_ROWS_PER_CELL = 1 << 20
_CELL_SPLIT_BITS = 15

_FINGERPRINT_BATCH_SIZE = 2048

# Parity check j covers the bits whose position has bit j set, so a syndrome is the position of the bit to flip.
_PARITY_CHECKS = [
    sum(1 << bit for bit in range(64) if bit >> check & 1) for check in range(6)
]


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_visitors: int = MAX_ROWS_PER_CELL
) -> DataFrame:
    """Return edges (``a``, ``b``) between near-duplicate values of a deduplicated ``fingerprint`` column.

    The edges yield the same connected components as the full set of pairs within ``max_distance``. Each cell returns
    only a spanning forest of the pairs it finds, so a dense cluster produces few edges.
    """
    ship_library(fingerprints.sparkSession)
    reach = COVERING_RADIUS + max_distance
    expected_replicas = (
        fingerprints.count()
        * sum(comb(64, weight) for weight in range(reach + 1))
        // 64
    )
    cell_bits = max(
        MIN_CELL_BITS, (expected_replicas // TARGET_ROWS_PER_CELL).bit_length()
    )
    replicated = _replicate_to_cells(fingerprints, reach, cell_bits)
    edge_dfs = []
    while split_bits := min(_CELL_SPLIT_BITS, MAX_CELL_BITS - cell_bits):
        skewed_cells = materialize(
            replicated.groupBy("cell").count().filter(col("count") > max_visitors)
        )
        if skewed_cells.isEmpty():
            break
        edge_dfs.append(
            _compare_in_cells(
                lookup_join(replicated, skewed_cells, "cell", "anti"),
                cell_bits,
                max_distance,
            )
        )
        skewed_fingerprints = materialize(
            lookup_join(replicated, skewed_cells, "cell", "semi")
            .select("fingerprint")
            .distinct()
        )
        cell_bits += split_bits
        subcell_rows = _replicate_to_cells(
            skewed_fingerprints, reach, cell_bits
        ).withColumn("parent", shiftright("cell", split_bits))
        replicated = lookup_join(
            subcell_rows,
            skewed_cells.withColumnRenamed("cell", "parent"),
            "parent",
            "semi",
        ).drop("parent")
    return union_all(
        [*edge_dfs, _compare_in_cells(replicated, cell_bits, max_distance)]
    )


def _compare_in_cells(
    replicated: DataFrame, cell_bits: int, max_distance: int
) -> DataFrame:
    def find_edges(cell: tuple[pa.Scalar], cell_rows: pa.Table) -> pa.Table:
        values = cell_rows["fingerprint"].to_numpy().view(np.uint64)
        edges = np.array(
            find_edges_in_cell(cell[0].as_py(), values, cell_bits, max_distance),
            np.uint64,
        ).reshape(-1, 2)
        return pa.table(
            {"a": edges[:, 0].astype(np.int64), "b": edges[:, 1].astype(np.int64)}
        )

    return replicated.groupBy("cell").applyInArrow(find_edges, "a bigint, b bigint")


def _replicate_to_cells(
    fingerprints: DataFrame, reach: int, cell_bits: int
) -> DataFrame:
    routing_keys = np.unique(_build_flip_masks(reach, cell_bits)[0]).astype(np.int64)
    syndrome_offsets = literal_array(
        sizes_to_offsets(np.bincount(routing_keys >> cell_bits)), "int"
    )
    fingerprint = col("fingerprint")
    parity_masks = np.array(_PARITY_CHECKS, np.uint64).view(np.int64).tolist()
    syndrome = sum(
        bit_count(fingerprint.bitwiseAND(mask)) % 2 * (1 << bit)
        for bit, mask in enumerate(parity_masks)
    )
    start = get(syndrome_offsets, syndrome)
    end = get(syndrome_offsets, syndrome + 1)
    prefix_masks = F.slice(
        literal_array(routing_keys % (1 << cell_bits), "bigint"), start + 1, end - start
    )
    replicated = fingerprints.select(fingerprint, explode(prefix_masks).alias("move"))
    return replicated.select(
        fingerprint,
        shiftrightunsigned(fingerprint, 64 - cell_bits)
        .bitwiseXOR(col("move"))
        .alias("cell"),
    )


def compute_syndromes(values: np.ndarray) -> np.ndarray:
    parities = (
        np.bitwise_count(values & np.uint64(mask)) & 1 for mask in _PARITY_CHECKS
    )
    return sum(parity << bit for bit, parity in enumerate(parities)).astype(np.uint64)


def compute_nearest_anchors(values: np.ndarray) -> np.ndarray:
    error_bit = compute_syndromes(values)
    return values ^ ((error_bit > 0).astype(np.uint64) << error_bit)


@cache
def _build_flip_masks(reach: int, cell_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted routing keys (syndrome, then cell prefix) and their masks, for all flips of up to ``reach`` bits.

    XOR with a mask maps a fingerprint to an anchor if and only if the mask and the fingerprint have the same syndrome.
    """
    bit_combinations = (
        bits for weight in range(reach + 1) for bits in combinations(range(64), weight)
    )
    flip_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )
    routing_keys = compute_syndromes(flip_masks) << cell_bits | flip_masks >> (
        64 - cell_bits
    )
    order = np.argsort(routing_keys)
    return routing_keys[order], flip_masks[order]


def find_edges_in_cell(
    cell: int, values: np.ndarray, cell_bits: int, max_distance: int
) -> list[tuple[int, int]]:
    """Return a spanning forest of the near-duplicate pairs found at the cell's anchors."""
    values, shift = np.sort(values), 64 - cell_bits
    anchors = compute_nearest_anchors(values)
    local_indices = np.flatnonzero(anchors >> shift == cell)
    if not len(local_indices):
        return []
    local_indices = local_indices[np.argsort(anchors[local_indices], kind="stable")]
    local_values = values[local_indices]
    anchors = anchors[local_indices]
    routing_keys, flip_masks = _build_flip_masks(
        COVERING_RADIUS + max_distance, cell_bits
    )

    forest = _SpanningForest()
    for start in range(0, len(values), _FINGERPRINT_BATCH_SIZE):
        batch = values[start : start + _FINGERPRINT_BATCH_SIZE]
        batch_idx, mask_idx = _find_matching_indices(
            compute_syndromes(batch) << cell_bits | (batch >> shift) ^ np.uint64(cell),
            routing_keys,
        )
        replica_idx, anchor_idx = _find_matching_indices(
            batch[batch_idx] ^ flip_masks[mask_idx], anchors
        )
        a = local_values[anchor_idx]
        b = batch[batch_idx[replica_idx]]
        is_match = (a < b) & (np.bitwise_count(a ^ b) <= max_distance)
        for pair in zip(a[is_match].tolist(), b[is_match].tolist()):
            forest.offer(*pair)
    return forest.links


def _find_matching_indices(
    probe_keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Equi-join two arrays, returning the indices into each of all matching pairs."""
    starts = np.searchsorted(sorted_keys, probe_keys)
    counts = np.searchsorted(sorted_keys, probe_keys, "right") - starts
    return np.repeat(np.arange(len(probe_keys)), counts), expand_ranges(starts, counts)


class _SpanningForest:
    """Union-find structure that keeps only the edges that merge two components."""

    def __init__(self):
        self.links: list[tuple[int, int]] = []
        self._parent: dict[int, int] = {}

    def offer(self, a: int, b: int) -> None:
        root_a, root_b = self._root(a), self._root(b)
        if root_a != root_b:
            self._parent[root_a] = root_b
            self.links.append((a, b))

    def _root(self, node: int) -> int:
        parent = self._parent
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node
