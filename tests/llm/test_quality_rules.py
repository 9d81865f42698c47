"""Tests for rule-based quality filtering. All low-quality sample text is synthetic."""

from pyspark.sql.functions import col

from tallyroom.llm.quality_rules import clean_documents, first_failed_rule
from tallyroom.llm.queries import quality_verdicts
from tests.llm.corpus import numbered, generate_text, read_table_rows
from tests.support import make_dataframe, get_physical_plan


def test_reports_first_failed_rule_per_line(spark):
    expected = {
        "Home | News | Contact us": "navigation",
        "Shop > Garden > Tools.": "navigation",
        "Read more...": "navigation",
        "We use cookies.": "boilerplate",
        "Copyright 2024 Someone. All rights reserved.": "boilerplate",
        "a heading without a stop": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "win### big$$$ now.": "punctuation",
        'They said, "Go home!"': None,
        "这是一句话。": None,
        "A paragraph. It was cut off in the mid": None,
        "The court read the privacy policy closely. " * 6: None,
        " \t": None,
    }
    lines = make_dataframe(spark, "line string", zip(expected))
    assert (
        dict(lines.select("line", first_failed_rule(col("line"))).collect()) == expected
    )


def test_drops_document_only_when_removed_fraction_exceeds_threshold(spark):
    body = generate_text(1, 90).replace("\n", " ")[:599] + "."
    unpunctuated = generate_text(2, 90).replace("\n", " ").replace(".", "")
    texts = [
        f"Menu\n{body}\n\n{generate_text(3, 10)}\nWe use cookies.",
        f"{body}\n{unpunctuated[:400]}",
        f"{body}\n{unpunctuated[:401]}",
    ]
    cleaned, at_threshold, over_threshold = sorted(
        clean_documents(numbered(spark, texts)).collect()
    )
    assert cleaned.clean_text == f"{body}\n\n{generate_text(3, 10)}"
    assert (
        cleaned.n_navigation_lines,
        cleaned.n_boilerplate_lines,
        cleaned.n_punctuation_lines,
    ) == (1, 1, 0)
    assert (
        cleaned.kept,
        at_threshold.kept,
        over_threshold.kept,
        over_threshold.base_failed,
    ) == (True, True, False, False)


def test_rejects_short_and_missing_texts(spark):
    rows = sorted(
        clean_documents(
            numbered(spark, [generate_text(1, 50), generate_text(1, 49), "", None])
        ).collect()
    )
    assert [(row.kept, row.lost_share) for row in rows] == [
        (True, 0),
        (False, 0),
        (False, 0),
        (False, 0),
    ]


def test_line_rules_agree_with_labels(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    result = quality_verdicts(spark, sample_dir).filter("NOT base_failed")
    rows = [row for row in result.collect() if row.doc_id in labels]
    assert sum(row.kept == labels[row.doc_id] for row in rows) >= 0.99 * len(rows)


def test_quality_filter_does_not_recompute_or_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        clean_documents(spark.read.parquet(f"{sample_dir}/documents.parquet")).filter(
            "kept"
        )
    )
    assert plan.count("sort_array") == 1 and "Exchange" not in plan
