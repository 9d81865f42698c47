"""On-disk storage for token ids, Huffman-coded by their frequency across the corpus.

A token folder holds two Parquet tables, so that Spark commits it safely on any file system:

- ``code``: the code ``length`` in bits of each used ``id``, which determines the canonical code. Written last.
- ``shards/shard=<number>``: the documents, sorted by ascending ``doc_id``. Each has its ``start`` offset in the global
  token stream, ``n_tokens``, its ``bits`` (most significant first, padded to a byte) and ``checkpoints``: the bit
  offset of each block of ``huffman.BLOCK_IDS`` ids. Each block can be decoded independently.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    format_string,
    get,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)

from tallyroom.functions.literals import literal_array
from tallyroom.llm.columns import valid_utf8_text
from tallyroom.llm.huffman import CanonicalCode, compute_code_lengths
from tallyroom.llm.tasks import sizes_to_offsets, with_arrow_columns
from tallyroom.llm.word_tokenizer import word_tokenizer
from tallyroom.operators.ordering import estimate_range_count, range_partition_id
from tallyroom.sources.scratch import new_scratch_path, scratch_scope

# The decoding table has 2 ** max_code_bits entries.
DEFAULT_MAX_CODE_BITS = 18

_CODE_SCHEMA = "id int, length int"
_SHARD_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, bits binary, checkpoints array<bigint>"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    max_code_bits: int = DEFAULT_MAX_CODE_BITS,
) -> None:
    """Tokenise each document, append ``end_id``, and write a new token folder. Fail if one already exists.

    Null or empty text is encoded as just the end id. Null ``doc_id`` values sort first, and ties are broken by a
    checksum of the token ids; duplicate rows are preserved. Other columns are not stored. Empty input produces a
    valid, empty folder. Special token strings in the text are encoded as configured in the tokenizer file.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = word_tokenizer(definition, end_id)
    with scratch_scope(spark):
        tokens = _tokenise_documents(docs, definition, end_id)
        lengths = compute_code_lengths(
            _count_token_ids(tokens, tokenizer.id_type, tokenizer.id_count),
            max_code_bits,
        )
        _write_shards(
            tokens, tokenizer.id_type, CanonicalCode(lengths), f"{folder}/shards"
        )
    used_ids = np.flatnonzero(lengths)
    spark.createDataFrame(
        pa.table({"id": used_ids, "length": lengths[used_ids]}), _CODE_SCHEMA
    ).write.parquet(f"{folder}/code")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and decoded ``ids`` (packed little-endian uint32)."""
    code_table = spark.read.schema(_CODE_SCHEMA).parquet(f"{folder}/code").toArrow()
    lengths = np.bincount(
        code_table["id"].to_numpy(), code_table["length"].to_numpy()
    ).astype(np.uint8)
    code = CanonicalCode(lengths)

    def decode_batch(bits: pa.Array, checkpoints: pa.Array, counts: pa.Array) -> list:
        decoded = code.decode(
            bits.to_pylist(), checkpoints.flatten().to_numpy(), counts.to_numpy()
        )
        return [[ids.tobytes() for ids in decoded]]

    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
    decoded = with_arrow_columns(
        shards,
        decode_batch,
        "ids binary",
        col("bits"),
        col("checkpoints"),
        col("n_tokens"),
    )
    return decoded.select("doc_id", "start", "n_tokens", "ids")


def _tokenise_documents(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """Tokenise the documents and materialize the result. A unique ``row`` id lets duplicate rows span shards."""

    def tokenise_batch(texts: pa.Array) -> list:
        return [word_tokenizer(definition, end_id).encode(texts)]

    bytes_per_id = np.dtype(word_tokenizer(definition, end_id).id_type).itemsize
    encoded = with_arrow_columns(
        docs.select("doc_id", "text"),
        tokenise_batch,
        "ids binary",
        valid_utf8_text(),
        slice_bytes=4 << 20,
    )
    tokens = encoded.select(
        col("doc_id").cast("bigint"),
        (octet_length("ids") / bytes_per_id).cast("bigint").alias("n_tokens"),
        crc32("ids").alias("checksum"),
        monotonically_increasing_id().alias("row"),
        "ids",
    )
    path = new_scratch_path(docs.sparkSession)
    tokens.write.parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(tokens.schema).parquet(path)


def _count_token_ids(tokens: DataFrame, id_type: str, vocab_size: int) -> np.ndarray:
    """Count occurrences of each token id. Per-task counts and the collected totals have at most one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                np.add.at(counts, np.frombuffer(ids.as_buffer(), id_type), 1)
        used_ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": used_ids, "n": counts[used_ids]})

    partial_counts = tokens.select("ids").mapInArrow(
        count_partition, "id bigint, n bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _write_shards(
    tokens: DataFrame, id_type: str, code: CanonicalCode, path: str
) -> None:
    """Write shards range-partitioned on ``doc_id`` quantiles. Documents are Huffman-coded before their only shuffle."""

    def encode_batch(ids: pa.Array, counts: pa.Array) -> list:
        return list(
            code.encode(
                np.frombuffer(b"".join(ids.to_pylist()), id_type), counts.to_numpy()
            )
        )

    sort_keys = "doc_id", "checksum", "row"
    sharded = tokens.withColumn(
        "shard",
        range_partition_id(tokens, struct(*sort_keys), estimate_range_count(tokens)),
    )
    shard_sizes = dict(sharded.groupBy("shard").agg(F.sum("n_tokens")).collect())
    shard_offsets = sizes_to_offsets(
        [shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=0))]
    )

    schema = "bits binary, checkpoints array<bigint>"
    encoded = with_arrow_columns(
        sharded,
        encode_batch,
        schema,
        col("ids"),
        col("n_tokens"),
        slice_bytes=128 << 10,
    )
    with_shard_offsets = encoded.withColumns(
        {
            "start": get(literal_array(shard_offsets, "bigint"), "shard"),
            "shard": format_string("%05d", "shard"),
        }
    )
    preceding_window = (
        Window.partitionBy("shard")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_doc_offsets = with_shard_offsets.withColumn(
        "start", col("start") + zeroifnull(F.sum("n_tokens").over(preceding_window))
    )
    output_df = with_doc_offsets.sortWithinPartitions("shard", *sort_keys).drop(
        "ids", "checksum", "row"
    )
    output_df.write.partitionBy("shard").parquet(path)
