"""Queries that run each text operator over the corpus in a data directory, returning one row per document or page.

Texts and token ids are returned as digests, so that two runs can be compared without moving the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    to_json,
    transform,
)

from tallyroom.llm import quality_rules
from tallyroom.llm.columns import total
from tallyroom.llm.decontamination import detect_contamination
from tallyroom.llm.encoding import encode_documents
from tallyroom.llm.extraction import extract_articles
from tallyroom.llm.quality_model import fit_quality_model, score_quality
from tallyroom.llm.repeats import remove_repeats
from tallyroom.llm.simhash import find_near_duplicate_groups
from tallyroom.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from tallyroom.llm.tasks import get_vocabulary_path
from tallyroom.llm.token_files import read_token_files, write_token_files
from tallyroom.operators.sizing import repartition_if_small
from tallyroom.sources.scratch import new_scratch_path
from tallyroom.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT_ID = 2


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is in duplicated 400-byte substrings, and a digest of the remaining bytes."""
    removed_bytes = total(transform("removed", lambda span: span.end - span.start))
    return remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        (octet_length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_file_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as Huffman-coded token files, and read back each document's offset, length and checksum."""
    output_dir = output or new_scratch_path(spark, "tokens")
    write_token_files(
        _read_documents(spark, data_dir),
        output_dir,
        get_vocabulary_path(WORD_VOCABULARY),
        END_OF_DOCUMENT_ID,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    flagged = detect_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, BENCHMARK)
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
        "leaked_words",
        "reparameterised",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, removed line counts per rule, and whether it is kept."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    removed_line_cols = (f"n_{rule}_lines" for rule in quality_rules.RULES)
    cleaned = quality_rules.clean_documents(_read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", *metric_cols, "base_failed", "kept", *removed_line_cols, "lost_share"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_articles(read_table(spark, data_dir, PAGES))
    return articles.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model and score each document. Labels for a third of the ids are held out from training."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    train_labels = read_table(spark, data_dir, LABELS).filter(~is_held_out)
    model = fit_quality_model(read_table(spark, data_dir, DOCUMENTS), train_labels)
    predicted = (col("score") >= 0.5).cast("int")
    scored = score_quality(_read_documents(spark, data_dir), model)
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded bytes."""
    return encode_documents(
        _read_documents(spark, data_dir),
        get_vocabulary_path(BYTE_VOCABULARY),
        round_trip=True,
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text"), "doc_id"
    )
