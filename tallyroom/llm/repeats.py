"""Exact substring deduplication: use suffix arrays to remove every long byte sequence that repeats in a corpus.

A corpus-wide suffix array does not fit on one machine, so the corpus is sharded to co-locate equal windows:

1. Texts are split into pieces around content-defined anchors (see ``repeat_search``).
2. A piece with a unique anchor cannot contain a repeat, so its bytes are never fetched. Identical pieces are
   fetched once, along with their occurrence count.
3. Pieces with the same anchor form a bucket. Skewed buckets are split on progressively more of their windows' content.
4. A suffix array is built for each shard of buckets to find the repeated windows.
"""

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    collect_set,
    explode,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tallyroom.functions.names import make_unique_column_name
from tallyroom.llm import repeat_search
from tallyroom.llm.columns import document_key, text_or_empty
from tallyroom.llm.tasks import with_arrow_columns
from tallyroom.operators.joins import lookup_join
from tallyroom.session import get_shuffle_parallelism
from tallyroom.sources.scratch import materialize

MIN_REPEAT_BYTES = 400
MAX_BUCKET_PIECES = 1000
SHARD_BYTES = 2 << 20

# Windows per piece in successive splits of a skewed bucket. At stride 1, each bucket is one distinct piece.
_STRIDES = (64, 8, 1)

# Use several shards per task to balance task sizes.
_SHARDS_PER_TASK = 8


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    max_bucket_pieces: int = MAX_BUCKET_PIECES,
) -> DataFrame:
    """Replace ``text`` with ``kept``, its UTF-8 bytes without the ``removed`` spans (``start``, exclusive ``end``).

    A byte is removed if it lies in a substring of ``min_bytes`` that also occurs at another position, in any
    document. All occurrences are removed, so duplicate rows of at least that length become empty, and a span boundary
    may fall inside a multi-byte character. Shorter texts are unchanged, and a null text becomes empty bytes.
    ``max_bucket_pieces`` only affects load balancing. Texts may be of any length and empty input gives empty output.
    Other columns pass through, unless an output column has the same name.
    """
    if not 1 <= min_bytes <= repeat_search.MAX_WIDTH:
        raise ValueError(f"min_bytes must be between 1 and {repeat_search.MAX_WIDTH}")
    texts = docs.select(document_key().alias("key"), "text")
    occurrences = materialize(_find_piece_occurrences(texts, min_bytes))
    shared_anchors = (
        occurrences.groupBy("bucket")
        .agg(F.sum("times").alias("count"))
        .filter(col("count") > 1)
    )
    candidates = materialize(lookup_join(occurrences, shared_anchors, "bucket", "semi"))

    strides = [stride for stride in _STRIDES if stride <= min_bytes]
    piece_spans = materialize(
        _search_repeated_spans(
            materialize(_fetch_piece_content(texts, candidates)),
            min_bytes,
            max_bucket_pieces,
            strides,
        )
    )
    last_start = col("start") + (col("times") - 1) * (col("size") - min_bytes + 1)
    spans = _map_spans_to_occurrences(
        candidates.select("key", "start", last_start.alias("last_start"), "digest"),
        piece_spans,
        "last_start",
    )
    return _remove_spans_from_documents(
        docs, texts, spans.groupBy("key").agg(collect_set("span").alias("removed"))
    )


def _find_piece_occurrences(texts: DataFrame, width: int) -> DataFrame:
    def split_batch(values: pa.Array) -> list:
        return [repeat_search.split_into_pieces(values.to_pylist(), width)]

    schema = "pieces array<struct<start int, size int, lead int, times int, bucket bigint, digest binary>>"
    return with_arrow_columns(
        texts, split_batch, schema, text_or_empty().cast("binary")
    ).select("key", inline("pieces"))


def _fetch_piece_content(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Fetch each distinct piece's ``content`` from one document that contains it, and count its ``copies``."""

    def extract_pieces(compressed: pa.Array, starts: pa.Array, sizes: pa.Array) -> list:
        rows = zip(_decompress_texts(compressed), starts.to_pylist(), sizes.to_pylist())
        return [
            [
                [text[start : start + size] for start, size in zip(*ranges)]
                for text, *ranges in rows
            ]
        ]

    source = F.min(struct("key", "start", "size", "lead", "bucket")).alias("source")
    distinct_pieces = candidates.groupBy("digest").agg(
        source, F.sum("times").alias("copies")
    )
    request = struct(
        "digest",
        "copies",
        "source.start",
        "source.size",
        "source.lead",
        "source.bucket",
    )
    requests = distinct_pieces.groupBy("source.key").agg(
        collect_list(request).alias("request")
    )
    source_docs = lookup_join(
        _compress_text(texts, "packed"), requests, "key", keys_from=texts
    )
    inputs = map(col, ("packed", "request.start", "request.size"))
    fetched = with_arrow_columns(
        source_docs, extract_pieces, "content array<binary>", *inputs
    )
    pieces = fetched.select(inline(arrays_zip("request", "content")))
    return pieces.select(
        "request.digest", "request.copies", "request.lead", "request.bucket", "content"
    )


def _search_repeated_spans(
    pieces: DataFrame, width: int, max_bucket_pieces: int, strides: list[int]
) -> DataFrame:
    """Return the ``digest`` and ``span`` of each repeat in the distinct pieces, splitting skewed buckets recursively."""
    bucket_sizes = pieces.groupBy("bucket").count()
    skewed_buckets = (
        materialize(bucket_sizes.filter(col("count") > max_bucket_pieces))
        if strides
        else None
    )
    if skewed_buckets is None or skewed_buckets.isEmpty():
        return _search_shards(pieces, pieces.count(), width)

    parts = materialize(
        _split_pieces_by_stride(
            lookup_join(pieces, skewed_buckets, "bucket", "semi"), width, strides[0]
        )
    )
    first_value_aggs = (
        first(name).alias(name) for name in ("lead", "bucket", "content")
    )
    distinct_parts = materialize(
        parts.groupBy("digest").agg(F.sum("copies").alias("copies"), *first_value_aggs)
    )
    part_spans = materialize(
        _search_repeated_spans(distinct_parts, width, max_bucket_pieces, strides[1:])
    )
    parent_spans = _map_spans_to_occurrences(
        parts.select("whole", "start", "digest"), part_spans
    ).withColumnRenamed("whole", "digest")
    return _search_shards(
        lookup_join(pieces, skewed_buckets, "bucket", "anti"), pieces.count(), width
    ).unionByName(parent_spans)


def _search_shards(pieces: DataFrame, num_pieces: int, width: int) -> DataFrame:
    def search_shard(shard: pa.Table) -> pa.Table:
        anchor_offsets = shard["lead"].to_numpy()
        copies = shard["copies"].to_numpy()
        piece_indices, *bounds = repeat_search.find_repeated_spans(
            shard["content"].to_pylist(), anchor_offsets, copies, width
        )
        spans = pa.StructArray.from_arrays(
            list(np.array(bounds, np.int32)), ["start", "end"]
        )
        return pa.table({"digest": shard["digest"].take(piece_indices), "span": spans})

    # Every piece is shorter than 2 * width, which bounds the total size.
    num_shards = max(
        2 * width * num_pieces // SHARD_BYTES,
        _SHARDS_PER_TASK * get_shuffle_parallelism(pieces.sparkSession),
    )
    sharded = pieces.withColumn("shard", pmod("bucket", lit(num_shards))).drop("bucket")
    return sharded.groupBy("shard").applyInArrow(
        search_shard, "digest binary, span struct<start int, end int>"
    )


def _split_pieces_by_stride(pieces: DataFrame, width: int, stride: int) -> DataFrame:
    """Split each piece into parts by how far their windows start before the anchor, in steps of ``stride``.

    ``whole`` is the parent piece's digest. All windows in a step contain the same core substring around the anchor,
    so equal windows still share a bucket.
    """
    anchor_offset = col("lead")
    content = col("content")
    last_window = octet_length(content) - width
    steps = sequence(
        floor((anchor_offset - last_window) / stride), floor(anchor_offset / stride)
    )
    core_start = (anchor_offset - col("step") * stride).cast("int")
    first_start = greatest(core_start - stride + 1, lit(0))
    last_start = least(core_start, last_window)
    part = substring(content, first_start + 1, last_start - first_start + width)
    return pieces.withColumn("step", explode(steps)).select(
        col("digest").alias("whole"),
        first_start.alias("start"),
        unhex(sha2(part, 224)).alias("digest"),
        "copies",
        (anchor_offset - first_start).alias("lead"),
        xxhash64(
            "step", substring(content, core_start + 1, lit(width - stride + 1))
        ).alias("bucket"),
        part.alias("content"),
    )


def _map_spans_to_occurrences(
    occurrences: DataFrame, piece_spans: DataFrame, last_start_col: str = "start"
) -> DataFrame:
    """Shift piece-relative spans by the ``start`` offset of each occurrence of the piece.

    A piece with consecutive occurrences is repeated in full, so its span extends to the end of the last occurrence.
    """
    start = col("start") + col("span.start")
    end = col(last_start_col) + col("span.end")
    shifted = lookup_join(occurrences, piece_spans, "digest").withColumn(
        "span", struct(start.alias("start"), end.alias("end"))
    )
    return shifted.drop("start", last_start_col, "digest")


def _remove_spans_from_documents(
    docs: DataFrame, texts: DataFrame, spans: DataFrame
) -> DataFrame:
    def remove_spans(compressed: pa.Array, starts: pa.Array, ends: pa.Array) -> list:
        return list(
            zip(
                *map(
                    _remove_spans_from_text,
                    _decompress_texts(compressed),
                    starts.to_pylist(),
                    ends.to_pylist(),
                )
            )
        )

    join_key = make_unique_column_name("_key", *docs.columns)
    spans, keys = (df.withColumnRenamed("key", join_key) for df in (spans, texts))
    compressed_docs = _compress_text(
        docs.drop("removed").withColumn(join_key, document_key()), "kept"
    )
    docs_with_spans = lookup_join(
        compressed_docs, spans, join_key, "left", keys_from=keys
    ).drop(join_key)
    inputs = map(col, ("kept", "removed.start", "removed.end"))
    return with_arrow_columns(
        docs_with_spans,
        remove_spans,
        "kept binary, removed array<struct<start int, end int>>",
        *inputs,
    )


def _remove_spans_from_text(
    text: bytes, starts: list[int] | None, ends: list[int] | None
) -> tuple[bytes, list[tuple[int, int]]]:
    """Return the text with the spans removed, and the spans after merging any that overlap or are adjacent."""
    segments, merged_spans, cursor = [], [], 0
    for start, end in sorted(zip(starts or (), ends or ())):
        if merged_spans and start <= cursor:
            start = merged_spans.pop()[0]
        else:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
        merged_spans.append((start, cursor))
    return b"".join([*segments, text[cursor:]]), merged_spans


def _compress_text(df: DataFrame, output_col: str) -> DataFrame:
    """Replace ``text`` with its zstd-compressed bytes, which shrinks a shuffle far more than Spark's own codec does."""

    def compress_batch(values: pa.Array) -> list:
        return [
            list(map(zstandard.ZstdCompressor(level=1).compress, values.to_pylist()))
        ]

    return with_arrow_columns(
        df, compress_batch, f"{output_col} binary", text_or_empty().cast("binary")
    ).drop("text")


def _decompress_texts(compressed: pa.Array) -> list[bytes]:
    return list(map(zstandard.ZstdDecompressor().decompress, compressed.to_pylist()))
