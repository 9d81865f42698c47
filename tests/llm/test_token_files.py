import itertools

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import crc32, lit

from tallyroom.llm.huffman import BLOCK_IDS, CanonicalCode, compute_code_lengths
from tallyroom.llm.queries import WORD_VOCABULARY
from tallyroom.llm.tasks import get_vocabulary_path
from tallyroom.llm.token_files import read_token_files, write_token_files
from tests.llm.brute_force import build_token_index
from tests.llm.corpus import numbered, generate_text
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "counts",
    [[1, 1, 2, 3, 5, 8, 13], [1, 10, 100, 1000, 10_000, 10**12], [4] * 5, [1, 9]],
)
@pytest.mark.parametrize("limit", [3, 4])
def test_length_limited_code_is_optimal(counts, limit):
    candidates = np.array(
        list(itertools.product(range(1, limit + 1), repeat=len(counts)))
    )
    min_cost = (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    lengths = compute_code_lengths(np.array(counts), limit)
    assert lengths.max() <= limit and (0.5**lengths).sum() == 1
    assert lengths @ np.array(counts) == min_cost


def test_code_lengths_for_zero_one_and_too_many_ids():
    assert compute_code_lengths(np.array([0, 0]), 4).tolist() == [0, 0]
    assert compute_code_lengths(np.array([0, 7]), 4).tolist() == [0, 1]
    with pytest.raises(ValueError):
        compute_code_lengths(np.ones(5, int), 2)


def test_codewords_are_canonical_and_packed_msb_first():
    code = CanonicalCode(np.array([3, 0, 1, 3, 2], np.uint8))
    assert code.words.tolist() == [0b110, 0, 0b0, 0b111, 0b10]
    assert code.encode(np.array([0, 2, 3, 4, 3]), np.array([4, 1]))[0] == [
        bytes([0b11001111, 0]),
        bytes([0b11100000]),
    ]


@pytest.mark.parametrize("limit", [6, 25])
def test_documents_and_single_blocks_round_trip(limit):
    counts = np.array([1, BLOCK_IDS - 1, BLOCK_IDS, BLOCK_IDS + 1, 3 * BLOCK_IDS])
    ids = np.random.default_rng(0).integers(40, size=counts.sum())
    code = CanonicalCode(compute_code_lengths(2 ** np.arange(40), limit))
    bits, checkpoints = code.encode(ids, counts)
    assert np.array_equal(
        np.concatenate(code.decode(bits, np.concatenate(checkpoints), counts)), ids
    )
    assert np.array_equal(
        code.decode(bits[-1:], checkpoints[-1][2:], np.array([BLOCK_IDS]))[0],
        ids[-BLOCK_IDS:],
    )


def test_token_files_are_sorted_compact_and_never_overwritten(
    spark, tmp_path, as_if_large
):
    docs = (
        numbered(spark, [generate_text(seed, 100) for seed in range(200)])
        .withColumn("shard", lit("mine"))
        .repartition(5)
    )
    write_token_files(docs, str(tmp_path), get_vocabulary_path(WORD_VOCABULARY), 2)
    rows = [
        row
        for path in sorted(tmp_path.glob("shards/*/*.parquet"))
        for row in pq.read_table(path).to_pylist()
    ]
    assert [row["doc_id"] for row in rows] == list(range(200))
    assert 8 * sum(len(row["bits"]) for row in rows) < 9 * sum(
        row["n_tokens"] for row in rows
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            docs.limit(1), str(tmp_path), get_vocabulary_path(WORD_VOCABULARY), 2
        )


def test_whitespace_preserving_tokenizer_receives_unsplit_text(spark, tmp_path):
    texts = ["One  two\n three", " ", generate_text(1, 50)]
    write_token_files(
        numbered(spark, texts),
        str(tmp_path),
        get_vocabulary_path("byte_bpe_50k.json"),
        2,
    )
    actual = read_token_files(spark, str(tmp_path)).withColumn("ids", crc32("ids"))
    assert_same_rows(
        actual, build_token_index(list(enumerate(texts)), "byte_bpe_50k.json")
    )
