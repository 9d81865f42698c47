"""Check corpus queries against brute-force references on samples, empty tables, and null, empty, huge and duplicate rows."""

import pytest

from tallyroom.llm import queries
from tests.llm import brute_force
from tests.llm.corpus import read_documents, read_table_rows
from tests.support import assert_same_rows, get_physical_plan

QUALITY_METRIC_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed"
)


def quality_summary(docs: brute_force.Documents) -> list[tuple]:
    return [
        (doc_id, *brute_force.compute_quality_metrics(text)) for doc_id, text in docs
    ]


def test_page_articles_match_article_elements(spark, corpus_dir):
    pages = read_table_rows(corpus_dir, "pages", "page_id", "url", "html")
    articles = [
        (page_id, url, brute_force.extract_article_text(html))
        for page_id, url, html in pages
    ]
    assert_same_rows(
        queries.page_articles(spark, corpus_dir),
        [(*row, len(row[2])) for row in articles],
    )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, corpus_dir):
    items = {
        text.upper()
        for (text,) in read_table_rows(corpus_dir, "benchmark", "text")
        if len(text or "") > 20
    }
    docs = read_documents(corpus_dir)
    counts = [
        (doc_id, sum(item in (text or "").upper() for item in items))
        for doc_id, text in docs
    ]
    actual = queries.benchmark_leaks(spark, corpus_dir).select(
        "doc_id", "n_items", "contaminated"
    )
    assert_same_rows(actual, [(doc_id, count, count > 0) for doc_id, count in counts])


@pytest.mark.parametrize("query", [queries.quality_verdicts, queries.benchmark_leaks])
def test_rule_based_operators_use_no_python_udfs(spark, sample_corpus, query):
    assert not any(
        keyword in get_physical_plan(query(spark, sample_corpus))
        for keyword in ("Python", "Arrow", "Pandas")
    )
