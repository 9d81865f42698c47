"""Encode and decode a corpus with byte-level BPE.

Long texts are split into overlapping chunks that are pre-tokenised in parallel across partitions. The chunks are
then stitched where their pre-token boundaries agree, and the pre-tokens are encoded. A text that fits in one chunk
needs no stitching and is encoded map-side, without a shuffle.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, length, posexplode, sha2

from tallyroom.llm.byte_bpe import SPLIT_PATTERN, byte_pair_codec
from tallyroom.llm.columns import join_on_key_expression, valid_utf8_text
from tallyroom.llm.tasks import sizes_to_offsets, with_arrow_columns

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256


def encode_documents(
    docs: DataFrame,
    rank_file: str,
    pattern: str = SPLIT_PATTERN,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``ids``, the token ids of the full text, using a ``.tiktoken`` rank file. Chunk sizes do not affect them.

    Special tokens are treated as plain text, and a null or empty text has no ids. Duplicate rows get the same ids.
    ``round_trip`` also adds ``decoded``, as ``decode_documents`` would, without a second pass through Python.
    Texts may be of any length, and empty input gives empty output. Other columns pass through unless they share a
    name with an output column.
    """
    ranks = Path(rank_file).read_bytes()
    output_fields = (
        {"ids": "array<int>", "decoded": "binary"}
        if round_trip
        else {"ids": "array<int>"}
    )
    schema = ", ".join(map(" ".join, output_fields.items()))

    def build_output_arrays(packed_ids: list[bytes]) -> list[pa.Array]:
        offsets = sizes_to_offsets([len(buffer) // 4 for buffer in packed_ids])
        ids = pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed_ids), np.int32)
        )
        return (
            [ids, byte_pair_codec(ranks, pattern).decode(ids)] if round_trip else [ids]
        )

    def encode_short_texts(texts: pa.Array) -> list:
        codec = byte_pair_codec(ranks, pattern)
        return build_output_arrays(
            [codec.encode(codec.pre_tokens(text)) for text in texts.to_pylist()]
        )

    def stitch_and_encode(chunks: pa.Table) -> pa.Table:
        codec, chunks = byte_pair_codec(ranks, pattern), chunks.sort_by("start")
        text = "".join(chunk[:chunk_chars] for chunk in chunks["chunk"].to_pylist())
        packed_ids = codec.encode(
            codec.stitch(
                text,
                (
                    boundaries.values.to_numpy().tolist()
                    for boundaries in chunks["boundaries"]
                ),
            )
        )
        return pa.table(
            [chunks["key"][:1], *build_output_arrays([packed_ids])],
            ["key", *output_fields],
        )

    is_long = length(valid_utf8_text()) > chunk_chars + overlap_chars
    long_docs = docs.filter(is_long)
    join_key = sha2(valid_utf8_text(), 256)
    chunks = _pre_tokenise_chunks(
        long_docs.select(join_key.alias("key"), "text"),
        ranks,
        pattern,
        chunk_chars,
        overlap_chars,
    )
    encoded = chunks.groupBy("key").applyInArrow(
        stitch_and_encode, f"key string, {schema}"
    )
    return with_arrow_columns(
        docs.filter(~is_long), encode_short_texts, schema, valid_utf8_text()
    ).union(join_on_key_expression(long_docs, join_key, encoded))


def decode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``, the bytes of the tokens in ``ids``. Null gives empty bytes; an out-of-range id is an error."""
    ranks = Path(rank_file).read_bytes()

    def decode_batch(ids: pa.Array) -> list:
        return [byte_pair_codec(ranks, SPLIT_PATTERN).decode(ids)]

    return with_arrow_columns(
        docs, decode_batch, "decoded binary", coalesce("ids", array())
    )


def _pre_tokenise_chunks(
    texts: DataFrame, ranks: bytes, pattern: str, chunk_size: int, overlap: int
) -> DataFrame:
    """Return ``key``, ``start``, ``chunk`` and ``boundaries`` per chunk. Duplicate texts share one set of chunks."""

    def split_into_chunks(batch: pa.Array) -> list:
        return [
            [
                [
                    text[start : start + chunk_size + overlap]
                    for start in range(0, len(text), chunk_size)
                ]
                for text in batch.to_pylist()
            ]
        ]

    def pre_tokenise(chunks: pa.Array, starts: pa.Array) -> list:
        chunk_boundaries = map(
            byte_pair_codec(ranks, pattern).boundaries, chunks.to_pylist()
        )
        return [
            [
                np.array(offsets, np.int32) + start
                for offsets, start in zip(chunk_boundaries, starts.to_pylist())
            ]
        ]

    exploded = with_arrow_columns(
        texts, split_into_chunks, "chunks array<string>", valid_utf8_text()
    ).select("key", posexplode("chunks"))
    chunks = exploded.select(
        "key", (col("pos") * chunk_size).alias("start"), col("col").alias("chunk")
    ).distinct()
    return with_arrow_columns(
        chunks, pre_tokenise, "boundaries array<int>", col("chunk"), col("start")
    )
