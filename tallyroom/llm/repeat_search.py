"""NumPy routines for exact substring deduplication: splitting texts into pieces and searching a shard for repeats.

A *window* is any substring of ``width`` bytes. Its *anchor* is the position of its minimizer, the byte n-gram with
the smallest hash, so equal windows have the same anchor at the same offset. A *piece* is the bytes of consecutive
windows that share their anchor, and its *lead* is the anchor's offset within it.
"""

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tallyroom.llm.suffix_array import build_lcp_array, build_suffix_array
from tallyroom.llm.tasks import expand_ranges, sizes_to_offsets

# Suffixes are sorted as sequences of cells of this many bytes, with cell boundaries aligned to the anchors.
CELL_BYTES = 32

# Anchors are computed per block, with the block offset packed into the low 16 bits of each 32-bit hash.
_BLOCK_BYTES = 1 << 16
MAX_WIDTH = _BLOCK_BYTES // 2
_HASH_MULTIPLIER = 0x9E3779B1


class Piece(NamedTuple):
    """A content-defined chunk of a text. ``times`` counts its consecutive occurrences where the text is periodic.

    ``bucket`` is a hash of the n-gram at the anchor, and ``digest`` is a 128-bit hash of the whole piece.
    """

    start: int
    size: int
    lead: int
    times: int
    bucket: int
    digest: bytes


def split_into_pieces(texts: list[bytes], width: int) -> list[list[Piece]]:
    """Split each text into pieces that cover each of its windows exactly once."""
    data = b"".join(texts)
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    ngram_size = 1 << (max(width // 3, 1).bit_length() - 1)
    pieces = [[] for _ in texts]
    for runs in _iter_anchor_runs(
        np.frombuffer(data, np.uint8), text_offsets, width, ngram_size
    ):
        text_indices = np.searchsorted(text_offsets, runs[0], "right") - 1
        occurrences = zip(
            text_indices.tolist(), *(runs - text_offsets[text_indices]).tolist()
        )
        for (text_index, content), group in groupby(
            occurrences, lambda run: (run[0], texts[run[0]][run[1] : run[2]])
        ):
            (_, start, end, anchor), *duplicates = group
            bucket = (
                xxh3_64_intdigest(texts[text_index][anchor : anchor + ngram_size]) >> 1
            )
            digest = xxh3_128_digest(content)
            pieces[text_index].append(
                Piece(
                    start,
                    end - start,
                    anchor - start,
                    1 + len(duplicates),
                    bucket,
                    digest,
                )
            )
    return pieces


def _iter_anchor_runs(
    data: np.ndarray, text_offsets: np.ndarray, width: int, ngram_size: int
) -> Iterator[np.ndarray]:
    """Yield the starts, ends and anchors of the pieces, block by block. No piece crosses a text boundary."""
    breaks = np.concatenate([text_offsets, text_offsets - width + 1])
    for block_start in range(0, len(data) - width + 1, _BLOCK_BYTES - width + 1):
        anchors = _find_anchors(
            data[block_start : block_start + _BLOCK_BYTES], width, ngram_size
        )
        is_run_start = np.concatenate([[True], anchors[1:] != anchors[:-1]])
        is_run_start[
            breaks[(breaks >= block_start) & (breaks < block_start + len(anchors))]
            - block_start
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        runs = block_start + np.array(
            [
                run_starts,
                np.append(run_starts[1:], len(anchors)) + width - 1,
                anchors[run_starts],
            ]
        )
        yield runs[
            :, runs[1] <= text_offsets[np.searchsorted(text_offsets, runs[0], "right")]
        ]


def _find_anchors(block: np.ndarray, width: int, ngram_size: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each window of a block.

    The rolling hash and the sliding minimum are both computed by repeatedly doubling the span they cover.
    """
    hashes, span = block.astype(np.uint32), 1
    while span < ngram_size:
        hashes = (
            hashes[:-span] * np.uint32(pow(_HASH_MULTIPLIER, span, 1 << 32))
            + hashes[span:]
        )
        span *= 2
    minimizers = hashes * np.uint32(_HASH_MULTIPLIER) & np.uint32(
        0xFFFF0000
    ) | np.arange(len(hashes), dtype=np.uint32)
    span = 1
    while step := min(span, width - ngram_size + 1 - span):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span += step
    return minimizers.astype(np.uint16)


def find_repeated_spans(
    pieces: list[bytes], anchor_offsets: np.ndarray, copies: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the piece index, start and end of each run of repeated windows, counting all ``copies`` of each piece."""
    cell_size = min(CELL_BYTES, max(width // 4, 1))
    sizes = np.array([len(piece) for piece in pieces])
    left_pads = -anchor_offsets % cell_size
    padded_sizes = (left_pads + sizes) // cell_size * cell_size + cell_size
    padded_pieces = (
        piece.rjust(len(piece) + pad).ljust(size)
        for piece, pad, size in zip(pieces, left_pads, padded_sizes)
    )
    cells = np.frombuffer(b"".join(padded_pieces), np.uint8).reshape(-1, cell_size)
    starts = sizes_to_offsets(padded_sizes)[:-1] + left_pads
    window_counts = sizes - width + 1

    weights = np.zeros(cells.size, np.uint8)
    weights[expand_ranges(starts, window_counts)] = np.repeat(
        np.minimum(copies, 2), window_counts
    )
    edges = np.flatnonzero(
        np.diff(
            _mark_repeated_windows(cells, weights, width), prepend=False, append=False
        )
    )
    piece_indices = np.searchsorted(starts, edges[::2], "right") - 1
    return (
        piece_indices,
        edges[::2] - starts[piece_indices],
        edges[1::2] - starts[piece_indices] + width - 1,
    )


def _mark_repeated_windows(
    cells: np.ndarray, weights: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the positions where ``weights`` summed over equal windows exceeds 1. Padding has weight 0.

    A window starts ``offset`` bytes before a cell, and equal windows have the same offset. Two windows are therefore
    equal if their cells lie in one suffix array interval with a common prefix of ``width - offset`` bytes, and the
    preceding cells have a common suffix of ``offset`` bytes.
    """
    cell_size = cells.shape[1]
    suffix_array, lcp = _build_suffix_and_lcp_arrays(cells)
    # Most suffixes share too short a prefix with both neighbours and can be pruned.
    is_candidate = lcp > width - cell_size
    is_candidate[:-1] |= is_candidate[1:]
    suffix_array = suffix_array[is_candidate]
    lcp = lcp[is_candidate]
    prev_cell_order, prev_cell_lcp = _sort_rows_with_lcp(cells[suffix_array - 1, ::-1])
    prev_cell_ranks = np.argsort(prev_cell_order)

    is_repeated = weights > 1
    for offset in range(cell_size):
        positions = suffix_array * cell_size - offset
        class_ids = (
            np.cumsum(lcp < width - offset) * (len(suffix_array) + 1)
            + np.cumsum(prev_cell_lcp < offset)[prev_cell_ranks]
        )
        is_valid = (positions >= 0) & (weights[positions] > 0)
        _, class_indices, counts = np.unique(
            class_ids[is_valid], return_inverse=True, return_counts=True
        )
        is_repeated[positions[is_valid][counts[class_indices] > 1]] = True
    return is_repeated


def _build_suffix_and_lcp_arrays(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of the cells and its longest common prefix (LCP) array, with lengths in bytes."""
    symbols = np.unique(_as_byte_strings(cells), return_inverse=True)[1]
    suffixes = build_suffix_array(symbols)
    suffix_array = np.array(suffixes)
    lcp_cells = np.array(build_lcp_array(symbols, suffixes))
    prev_pos = suffix_array[:-1] + lcp_cells[1:]
    pos = suffix_array[1:] + lcp_cells[1:]
    partial_bytes = np.where(
        prev_pos < len(cells),
        _common_prefix_lengths(cells[prev_pos % len(cells)], cells[pos]),
        0,
    )
    return suffix_array, lcp_cells * cells.shape[1] + np.append(0, partial_bytes)


def _sort_rows_with_lcp(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(_as_byte_strings(rows))
    return order, np.append(
        0, _common_prefix_lengths(rows[order[:-1]], rows[order[1:]])
    )


def _as_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mismatches = left != right
    return np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), left.shape[1])
