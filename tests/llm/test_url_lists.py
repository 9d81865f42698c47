"""Tests for URL blocklists and allowlists. All hosts and lists are synthetic."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, concat, date_add, lit

from tallyroom.llm.url_lists import (
    ACTIONS,
    flag_blocked_captures,
    build_validity_intervals,
)
from tests.support import assert_same_rows, make_dataframe

ENTRY_SCHEMA = (
    "list_name string, pattern string, action string, listed_on date, expires_on date"
)
CAPTURE_SCHEMA = "url string, fetched_at date"


def date_from_offset(day_offset: int | None) -> date | None:
    return None if day_offset is None else date(2024, 1, 1) + timedelta(day_offset)


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("abuse", "Bad.Example.", "block", date_from_offset(1), None),
        ("abuse", "http://bad.example/", "remove", date_from_offset(5), None),
        ("abuse", "bad.example", "allow", date_from_offset(8), None),
        ("abuse", "bad.example", "block", date_from_offset(8), date_from_offset(9)),
        ("abuse", "bad.example", "block", date_from_offset(8), date_from_offset(12)),
        ("other", "bad.example", "block", date_from_offset(3), None),
        ("other", "bad.example", "block", date_from_offset(3), None),
        ("other", "expired.example", "block", date_from_offset(3), date_from_offset(3)),
        *[
            ("other", None, "block", date_from_offset(1), None),
            ("other", "a", None, date_from_offset(1), None),
            ("x", "a", "block", None, None),
        ],
    ]
    expected = [("abuse", 1, 5), ("abuse", 8, 12), ("other", 3, None)]
    assert_same_rows(
        build_validity_intervals(make_dataframe(spark, ENTRY_SCHEMA, entries)),
        [
            (
                name,
                "bad.example",
                "block",
                date_from_offset(start),
                date_from_offset(end),
            )
            for name, start, end in expected
        ],
    )


def test_patterns_match_whole_host_labels_and_path_segments(spark):
    entries = [
        (None, "bad.example", "block", date_from_offset(1), None),
        ("a", "ok.example/x", "block", date_from_offset(1), None),
    ]
    expected = {
        "HTTPS://user@WWW.Bad.Example.:8080/a?b#c": True,
        "bad.example": True,
        "http://notbad.example/": False,
        "http://bad.example.org/": False,
        "http://ok.example/?to=http://u@bad.example": False,
        "http://ok.example//x/y": True,
        "http://ok.example/xy": False,
        "http://ok.example/x" + "/deep" * 50_000: True,
        "": False,
        None: False,
    }
    captures = make_dataframe(
        spark,
        CAPTURE_SCHEMA,
        [*((url, date_from_offset(1)) for url in expected), ("bad.example", None)],
    )
    flagged = flag_blocked_captures(
        captures, make_dataframe(spark, ENTRY_SCHEMA, entries)
    )
    assert_same_rows(
        flagged.select("url", "blocked"), [*expected.items(), ("bad.example", False)]
    )


def test_blocked_flags_match_list_replay_as_of_fetch_time(spark, as_if_large):
    rng = random.Random(1)
    patterns = [
        "example",
        "a.example",
        "a.example/x",
        "w.a.example",
        "w.a.example/x",
        "w.a.example/x/y",
    ]
    entries = [
        (
            rng.choice("pq"),
            rng.choice(patterns),
            rng.choice(ACTIONS),
            date_from_offset(n),
            rng.choice([None, date_from_offset(n + 4)]),
        )
        for n in rng.choices(range(40), k=60)
    ]
    patterns_by_url = {
        "w.a.example/x/y/z": patterns,
        "a.example/x": patterns[:3],
        "b.example": patterns[:1],
        "c": [],
    }
    captures = [
        (url, date_from_offset(n)) for url in patterns_by_url for n in range(-1, 46)
    ] + [("a.example/x", date_from_offset(20))] * 200

    def is_blocked(url: str, as_of: date) -> bool:
        history = [
            entry
            for entry in entries
            if entry[3] <= as_of and entry[1] in patterns_by_url[url]
        ]
        history.sort(
            key=lambda entry: (entry[3], ACTIONS.index(entry[2]), entry[4] or date.max)
        )
        latest = {entry[:2]: entry for entry in history}.values()
        active = [
            entry
            for entry in latest
            if entry[2] != "remove" and as_of < (entry[4] or date.max)
        ]
        return max(
            ((patterns.index(entry[1]), entry[2] == "block") for entry in active),
            default=(0, False),
        )[1]

    flagged = flag_blocked_captures(
        make_dataframe(spark, CAPTURE_SCHEMA, captures),
        make_dataframe(spark, ENTRY_SCHEMA, entries),
    )
    assert_same_rows(
        flagged.select("url", "fetched_at", "blocked"),
        [(*row, is_blocked(*row)) for row in captures],
    )


def test_handles_hot_host_with_daily_list_updates(spark):
    num_days, num_captures = 3650, 40_000
    daily_entries = [
        (
            "feed",
            "hot.example",
            ("block", "allow", "remove")[n % 3],
            date_from_offset(n),
            None,
        )
        for n in range(num_days)
    ]
    entries = make_dataframe(
        spark,
        ENTRY_SCHEMA,
        [
            *daily_entries,
            ("feed", "other.example/a", "block", date_from_offset(0), None),
        ],
    )
    day_offset = (col("id") % num_days).cast("int")
    captures = spark.range(num_captures).withColumns(
        {
            "url": concat(lit("hot.example/"), "id"),
            "fetched_at": date_add(lit(date_from_offset(0)), day_offset),
        }
    )
    is_correct = col("blocked") == (day_offset % 3 == 0)
    assert_same_rows(
        flag_blocked_captures(captures, entries).groupBy(is_correct).count(),
        [(True, num_captures)],
    )


def test_handles_empty_captures_or_entries(spark):
    captures = make_dataframe(spark, CAPTURE_SCHEMA, [("a", date_from_offset(1))])
    entries = make_dataframe(
        spark, ENTRY_SCHEMA, [("a", "a", "block", date_from_offset(1), None)]
    )
    assert [
        row.blocked
        for row in flag_blocked_captures(captures, entries.limit(0)).collect()
    ] == [False]
    assert flag_blocked_captures(captures.limit(0), entries).isEmpty()


@pytest.mark.parametrize("time_type", ["timestamp", "timestamp_ntz", "string"])
def test_intervals_respect_time_of_day_and_span_days(spark, time_type):
    changelog = [
        ("block", "2024-01-01 09:00:00", None),
        ("remove", "2024-01-01 15:00:00", None),
        ("allow", "2024-01-03 06:00:00", None),
        ("block", "2024-01-03 20:00:00", None),
        ("block", "2024-01-07 10:00:00", "2024-01-07 12:30:00"),
        ("remove", "2024-01-07 18:00:00", None),
    ]
    expected = [
        ("2024-01-01 08:00:00", False, None),
        ("2024-01-01 09:00:00", True, "2024-01-01 15:00:00"),
        ("2024-01-01 15:00:00", False, None),
        ("2024-01-02 12:00:00", False, None),
        ("2024-01-03 19:59:59", False, "2024-01-03 20:00:00"),
        ("2024-01-05 12:00:00", True, "2024-01-07 10:00:00"),
        ("2024-01-07 09:00:00", True, "2024-01-07 10:00:00"),
        ("2024-01-07 12:29:59", True, "2024-01-07 12:30:00"),
        ("2024-01-07 12:30:00", False, None),
    ]
    entries = make_dataframe(
        spark,
        ENTRY_SCHEMA.replace("date", "string"),
        [(None, "bad.example", *entry) for entry in changelog],
    )
    captures = make_dataframe(
        spark,
        CAPTURE_SCHEMA.replace("date", "string"),
        [("bad.example/a", row[0]) for row in expected],
    )
    flagged = flag_blocked_captures(
        captures.withColumn("fetched_at", col("fetched_at").cast(time_type)),
        entries.withColumns(
            {name: col(name).cast(time_type) for name in ("listed_on", "expires_on")}
        ),
    )
    assert_same_rows(
        flagged.selectExpr("string(fetched_at)", "blocked", "string(valid_to)"),
        expected,
    )
