"""Tests for the corpus pipeline. The password in the test corpus is fake."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tallyroom.llm.tables import DOCUMENTS
from tallyroom.sources.tables import read_table
from tests.llm.brute_force import byte_pair_encoding, sha256_hex
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    QUESTION,
    read_documents,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows


def test_pipeline_applies_every_stage(spark, tmp_path):
    documents = {
        1: "Too short.",
        2: generate_text(1, 3000),
        3: generate_text(1, 3000) + " More.",
        4: f"{generate_text(2, 60)} {QUESTION}",
        5: f"{generate_text(3, 60)} My password: hunter22 is safe.",
        6: f"Home | News | Contact\n{generate_text(4, 60)}",
        7: generate_text(4, 60),
    }
    corpus = write_corpus(tmp_path, documents.items(), benchmark=[(1, QUESTION)])
    actual = {
        row.doc_id: byte_pair_encoding().decode(row.ids)
        for row in corpus_pipeline.run(spark, corpus).collect()
    }
    assert actual == {
        2: documents[2],
        5: documents[5].replace("hunter22", "[SECRET]"),
        6: documents[7],
    }


@pytest.mark.parametrize(("stage", "dropped"), list(enumerate([10, 6, 2, 0, 0])))
def test_each_stage_handles_edge_cases_and_column_name_collisions(
    spark, awkward_corpus, stage, dropped
):
    source_df = read_table(spark, awkward_corpus, DOCUMENTS)
    docs = source_df.withColumns(
        dict.fromkeys(["kept", "clean_text", "key", "secrets", "ids"], lit("mine"))
    )
    result = corpus_pipeline.STAGES[stage][1](spark, docs, awkward_corpus)
    assert len(result.collect()) == len(EDGE_CASE_DOCUMENTS) - dropped
    assert stage == 4 or result.dtypes == source_df.dtypes


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


def test_encode_tokens_round_trips_text(spark, awkward_corpus):
    encoded = corpus_pipeline.encode_tokens(
        spark, read_table(spark, awkward_corpus, DOCUMENTS), awkward_corpus
    )
    expected = [
        (doc_id, sha256_hex(text or ""))
        for doc_id, text in read_documents(awkward_corpus)
    ]
    assert_same_rows(encoded.select("doc_id", "decoded_sha256"), expected)
