"""Convert raw documents to token ids: clean, deduplicate, decontaminate, redact and encode.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result is checkpointed to
shared storage, so losing an executor recomputes at most part of one stage.

Run with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``, with TOKENIZER_DIR set to the vocabulary directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from tallyroom.llm.decontamination import remove_contaminated
from tallyroom.llm.encoding import encode_documents
from tallyroom.llm.quality_rules import clean_documents
from tallyroom.llm.queries import BYTE_VOCABULARY
from tallyroom.llm.secret_scan import redact_secrets
from tallyroom.llm.simhash import remove_near_duplicates
from tallyroom.llm.tables import BENCHMARK, DOCUMENTS
from tallyroom.llm.tasks import get_vocabulary_path
from tallyroom.operators.sizing import repartition_if_small
from tallyroom.session import build_session
from tallyroom.sources.scratch import new_scratch_path, scratch_scope, write_parquet
from tallyroom.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents and lines that fail the quality rules. Documents with null or empty text are dropped."""
    passed_df = clean_documents(docs).filter("kept")
    return _to_documents_schema(passed_df.withColumn("text", col("clean_text")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group, dropping exact duplicate rows as well."""
    return remove_near_duplicates(docs.select(*DOCUMENTS.columns))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. An empty benchmark drops nothing."""
    return remove_contaminated(
        docs.select(*DOCUMENTS.columns), read_table(spark, sf_dir, BENCHMARK)
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker. All documents are kept, and null text stays null."""
    return _to_documents_schema(redact_secrets(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as byte-level BPE ids, with a hash of the decoded text. Null or empty text yields no ids."""
    encoded_df = encode_documents(
        docs, get_vocabulary_path(BYTE_VOCABULARY), round_trip=True
    )
    n_tokens = size("ids").cast("bigint").alias("n_tokens")
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        n_tokens,
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("byte_bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the token ids of those that pass."""
    docs = repartition_if_small(read_table(spark, sf_dir, DOCUMENTS), "doc_id")
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            docs = write_parquet(stage(spark, docs, sf_dir), output_path)
    return docs


def _to_documents_schema(df: DataFrame) -> DataFrame:
    return df.withColumn("n_chars", length("text").cast("bigint")).select(
        *DOCUMENTS.columns
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
