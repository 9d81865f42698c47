"""Canonical, length-limited Huffman coding of token ids, vectorised across documents."""

import numpy as np

from tallyroom.llm.tasks import sizes_to_offsets

# The decoder reads 32 bits from a byte boundary, and up to 7 of them precede the current codeword.
MAX_CODE_BITS = 25

# Each block of this many ids can be decoded independently, given its starting bit offset.
BLOCK_IDS = 256


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` from per-id counts by package-merge. Unused ids get 0."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids need a limit from {len(used_ids).bit_length()} to {MAX_CODE_BITS} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaf_masks, packages = [], np.empty(0, np.int64)
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        leaf_masks.append(order < len(used_ids))
        packages = weights[order][: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_masks):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class CanonicalCode:
    """Canonical Huffman code, with codewords assigned in order of length and then token id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._longest = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        sorted_ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        padding_bits = self._longest - lengths[sorted_ids].astype(np.int64)
        self.words = np.zeros(len(lengths), np.uint64)
        self.words[sorted_ids] = (
            sizes_to_offsets(1 << padding_bits)[:-1] >> padding_bits
        )
        # The decoding table maps each maximum-length bit string to the id and length of the codeword it starts with.
        self._id_at = np.repeat(sorted_ids.astype("<u4"), 1 << padding_bits)
        self._length_at = np.repeat(lengths[sorted_ids], 1 << padding_bits)

    def encode(
        self, ids: np.ndarray, counts: np.ndarray
    ) -> tuple[list[bytes], list[np.ndarray]]:
        """Return each document's bitstream and the bit offsets of its blocks.

        ``ids`` holds the concatenated token ids, and ``counts`` the number per document, which must be at least 1.
        """
        lengths = self.lengths[ids]
        doc_bounds = sizes_to_offsets(counts)
        unaligned_offsets = sizes_to_offsets(lengths)
        byte_bounds = sizes_to_offsets(
            (np.diff(unaligned_offsets[doc_bounds]) + 7) // 8
        )
        bit_offsets = unaligned_offsets[:-1] + np.repeat(
            8 * byte_bounds[:-1] - unaligned_offsets[doc_bounds[:-1]], counts
        )

        # Shift each codeword into a 64-bit window that begins at the 32-bit unit containing its first bit.
        shifted_codes = self.words[ids] << (
            64 - lengths - (bit_offsets & 31).astype(np.uint8)
        )
        unit_idx = bit_offsets >> 5
        unit_starts = np.flatnonzero(np.append(True, unit_idx[1:] != unit_idx[:-1]))
        merged = np.bitwise_or.reduceat(shifted_codes, unit_starts)
        units = np.zeros(unit_idx[-1] + 2, np.uint32)
        units[unit_idx[unit_starts]] = merged >> 32
        units[unit_idx[unit_starts] + 1] |= merged.astype(np.uint32)
        data = units.astype(">u4").tobytes()
        bitstreams = [
            data[start:end] for start, end in zip(byte_bounds, byte_bounds[1:])
        ]
        return bitstreams, [
            bit_offsets[start:end:BLOCK_IDS] - bit_offsets[start]
            for start, end in zip(doc_bounds, doc_bounds[1:])
        ]

    def decode(
        self, bitstreams: list[bytes], block_offsets: np.ndarray, counts: np.ndarray
    ) -> list[np.ndarray]:
        """Return each document's ids, given the concatenated bit offsets of all blocks. Blocks decode in lockstep."""
        data = b"".join(bitstreams)
        block_counts = -(-counts // BLOCK_IDS)
        bit_offsets = block_offsets + np.repeat(
            sizes_to_offsets([8 * len(stream) for stream in bitstreams])[:-1],
            block_counts,
        )
        lookahead = np.ndarray(len(data), ">u4", data + bytes(3), strides=1).astype(
            np.uint32
        )
        ids = np.empty((BLOCK_IDS, len(bit_offsets)), "<u4")
        # A partial block is decoded past its end, and the extra ids are discarded.
        for step in range(BLOCK_IDS):
            table_idx = (
                lookahead.take(bit_offsets >> 3, mode="clip")
                << (bit_offsets & 7).astype(np.uint32)
                >> (32 - self._longest)
            )
            self._id_at.take(table_idx, mode="clip", out=ids[step])
            bit_offsets += self._length_at.take(table_idx, mode="clip")
        flat_ids = ids.T.ravel()
        return [
            flat_ids[start : start + count]
            for start, count in zip(sizes_to_offsets(block_counts) * BLOCK_IDS, counts)
        ]
