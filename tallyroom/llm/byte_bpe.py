"""Byte-level byte-pair encoding (BPE) of a single text, with support for chunked pre-tokenization."""

import base64
import heapq
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import pyarrow as pa
import pyarrow.compute as pc
import regex

# Pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maximum lookahead past the end of a pre-token. Boundaries closer than this to the end of a chunk are unreliable.
LOOKAHEAD_CHARS = 4

# Per-worker cache limits. Frequent pre-tokens appear early, so a full cache stops adding entries rather than evicting.
MAX_CACHED_PIECES = 600_000
MAX_CACHED_PIECE_CHARS = 40


class BytePairCodec:
    """BPE codec backed by a ``.tiktoken`` file, which has one base64-encoded token and its rank per line.

    The pattern must match every character, and must not use capture groups or lookbehind.
    """

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        entries = (line.rpartition(b" ") for line in rank_file.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, _, rank in entries}
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._pattern = regex.compile(pattern)
        self._ids_of = _PieceCache(self._ranks).__getitem__

    def pre_tokens(self, text: str) -> list[str]:
        return self._pattern.findall(text)

    def boundaries(self, chunk: str) -> list[int]:
        """Return the pre-token boundaries of a chunk in isolation, omitting unreliable ones near its end."""
        offsets = list(accumulate(map(len, self.pre_tokens(chunk)), initial=0))
        return offsets[: bisect_right(offsets, len(chunk) - LOOKAHEAD_CHARS)]

    def stitch(
        self, text: str, chunk_boundaries: Iterable[Sequence[int]]
    ) -> Iterator[str]:
        """Yield a text's pre-tokens from the boundaries of its overlapping chunks, given as offsets into the text.

        A chunk may start inside a pre-token, but is correct from the first boundary it shares with the preceding
        output. If the overlap has none, as in a very long word, the text is rescanned until one is reached.
        """
        pos = 0
        for offsets in chain(chunk_boundaries, [[len(text)]]):
            while offsets and pos < offsets[-1]:
                idx = bisect_left(offsets, pos)
                aligned_offsets = (
                    offsets[idx:]
                    if offsets[idx] == pos
                    else [pos, self._pattern.match(text, pos).end()]
                )
                yield from (text[start:end] for start, end in pairwise(aligned_offsets))
                pos = aligned_offsets[-1]

    def encode(self, pre_tokens: Iterable[str]) -> bytes:
        """Encode pre-tokens as token ids, packed as 32-bit integers."""
        return b"".join(map(self._ids_of, pre_tokens))

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to concatenated raw bytes. A token may end partway through a character."""
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._tokens.take(ids.flatten())), b""
        )


class _PieceCache(dict):
    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self._ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", merge_pairs(piece.encode(), self._ranks)).tobytes()
        if len(self) < MAX_CACHED_PIECES and len(piece) <= MAX_CACHED_PIECE_CHARS:
            self[piece] = ids
        return ids


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Repeatedly merge the leftmost lowest-rank pair and return the token ids. A heap keeps long pieces fast."""
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    # Linked list of segments, indexed by start offset: each segment's end (0 once merged) and its predecessor's start.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(piece[pos : pos + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends[:size]) if end]


@lru_cache(maxsize=1)
def byte_pair_codec(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
    """Return the per-process codec, so that its pre-token cache is reused across tasks."""
    return BytePairCodec(rank_file, pattern)
