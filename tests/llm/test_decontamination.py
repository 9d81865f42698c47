"""Tests for benchmark decontamination. All questions and the people in them are fictional."""

import pytest

from tallyroom.llm.decontamination import detect_contamination, remove_contaminated
from tests.llm.corpus import numbered, generate_text
from tests.support import assert_same_rows, make_dataframe

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market and {1} cycles {3} {4} to the same market. "
    "If {5} leaves first, how much further than those {6} {4} does {1} have to travel?"
)
QUESTION = QUESTION_TEMPLATE.format("Alice", "Bob", 3, 12, "miles", "Alice", 3)
SHORT_QUESTION = "who painted the first green bicycle?"
MULTIPLE_CHOICE_QUESTION = (
    "what follows? a) at the end of the day it is warm b) at the end of the day it is cold "
    "c) neither of these can be known in advance"
)
BENCHMARK_SCHEMA = "item_id bigint, text string"

CASES = {
    "verbatim": QUESTION,
    "shouted": QUESTION.upper().replace(" ", " \n "),
    "title case": QUESTION.title(),
    "in part": " ".join(QUESTION.split()[1:15]),
    "other values": QUESTION_TEMPLATE.format(
        "Émile", "Kim", "2.5", "forty", "km", "Émile", "2.5"
    ),
    "other numbers in lower case": QUESTION_TEMPLATE.format(
        "alice", "bob", 7, 9, "miles", "alice", 7
    ).lower(),
    "one name for two": QUESTION_TEMPLATE.format("Kim", "Kim", 4, 5, "km", "Kim", 4),
    "two numbers for one": QUESTION_TEMPLATE.format("Lee", "Kim", 4, 5, "km", "Lee", 6),
    "one slip in a copy": QUESTION_TEMPLATE.format(
        "Alice", "Bob", 3, 12, "miles", "Alice", 4
    ),
    "same subject": "Alice walks to the market. How much further does Bob have to travel?",
    "short": SHORT_QUESTION,
    "choices": MULTIPLE_CHOICE_QUESTION,
    "a phrase of two choices": "well, at the end of the day it is only a game",
    "figures": "Rome 7 8 9 10 11 12 13 14 Paris",
}


@pytest.fixture(scope="module")
def verdicts(spark) -> dict:
    items = [
        (7, QUESTION),
        (8, SHORT_QUESTION),
        (9, "Oslo 1 2 3 4 5 6 7 8 Bern"),
        (10, MULTIPLE_CHOICE_QUESTION),
    ]
    docs = numbered(
        spark,
        [
            f"{generate_text(1, 30)} {text} {generate_text(2, 30)}"
            for text in CASES.values()
        ],
    )
    return dict(
        zip(
            CASES,
            sorted(
                detect_contamination(
                    docs, make_dataframe(spark, BENCHMARK_SCHEMA, items)
                ).collect()
            ),
        )
    )


@pytest.mark.parametrize(
    "case", ["verbatim", "shouted", "title case", "in part", "one slip in a copy"]
)
def test_detects_copied_question(verdicts, case):
    assert (
        verdicts[case].contaminated,
        verdicts[case].item_id,
        verdicts[case].reparameterised,
    ) == (True, 7, False)


@pytest.mark.parametrize("case", ["other values", "other numbers in lower case"])
def test_fully_matches_reparameterised_question(verdicts, case):
    assert (verdicts[case].leaked_words, verdicts[case].reparameterised) == (
        len(QUESTION.split()),
        True,
    )


@pytest.mark.parametrize(
    "case", ["one name for two", "two numbers for one", "same subject", "figures"]
)
def test_does_not_flag_different_question(verdicts, case):
    assert (
        verdicts[case].contaminated,
        verdicts[case].n_items,
        verdicts[case].item_id,
    ) == (False, 0, None)


def test_phrase_repeated_only_in_benchmark_item_counts_once(verdicts):
    assert not verdicts["a phrase of two choices"].contaminated
    assert (verdicts["choices"].item_id, verdicts["choices"].leaked_words) == (
        10,
        len(MULTIPLE_CHOICE_QUESTION.split()),
    )


def test_checks_all_documents_and_items_sharing_an_instruction(spark, as_if_large):
    instruction = (
        "read the passage below and then choose the answer that best fits the question"
    )
    items = [
        (n, f"{instruction} {generate_text(n % 50, 20).lower()}") for n in range(100)
    ]
    instruction_texts = [f"{'well ' * (n % 9)}{instruction} now" for n in range(300)]
    result = detect_contamination(
        numbered(spark, [*instruction_texts, items[57][1], "well now"]),
        make_dataframe(spark, BENCHMARK_SCHEMA, items),
    )
    expected = [
        *((n, 100, 0, 14) for n in range(300)),
        (300, 100, 7, 34),
        (301, 0, None, None),
    ]
    assert_same_rows(
        result.select("doc_id", "n_items", "item_id", "leaked_words"), expected
    )


def test_fully_matches_item_shorter_than_window(verdicts):
    assert (verdicts["short"].item_id, verdicts["short"].leaked_words) == (8, 6)


def test_fully_matches_copied_item_with_few_fixed_words(spark):
    items = [
        "What is the median of 12, 15, 18, 21, 24, 27, 30, 33, 36 and 39?",
        "Add 3 kg, 12 kg and 7 kg, then subtract 5 kg, 2 kg and 1 kg.",
        "2 3 5 7 11 13 17 19 23 29",
        "Factorise 8051 completely",
    ]
    clean_texts = [
        "40 41 42 43 44 45 46 47 48 and 49",
        "Factorise 77 completely",
        "",
        None,
    ]
    docs = numbered(
        spark,
        [
            *(
                f"{generate_text(1, 30)} {item.upper()} {generate_text(2, 30)}"
                for item in items
            ),
            *clean_texts,
        ],
    )
    benchmark = make_dataframe(
        spark, BENCHMARK_SCHEMA, list(enumerate([*items, "?", None]))
    )
    expected = [(n, n, len(item.split()), False) for n, item in enumerate(items)]
    contaminated = detect_contamination(docs, benchmark).filter("contaminated")
    assert_same_rows(
        contaminated.select("doc_id", "item_id", "leaked_words", "reparameterised"),
        expected,
    )
    assert_same_rows(
        remove_contaminated(docs, benchmark).select("text"), list(zip(clean_texts))
    )
