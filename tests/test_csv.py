"""Tests for CSV parsing, file reading and export. All data, including malformed records, is synthetic."""

import csv
import gzip
import itertools
import os
import random
from pathlib import Path

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from tallyroom.functions.csv import (
    CsvFormat,
    has_valid_field_count,
    parse_field,
    split_fields,
)
from tallyroom.sources.csv_export import write_indexed_csv
from tallyroom.sources.csv_files import (
    RECORD_SCHEMA,
    natural_sort_key,
    read_delivery,
    read_records,
)
from tallyroom.sources.csv_lenient import infer_types, read_headers, split_records
from tallyroom.spec import Table
from tests.support import (
    assert_same_rows,
    with_file_numbers,
    configured,
    make_dataframe,
    collect_tuples,
)

SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}


def scan_record(text: str) -> tuple[list[str], str]:
    """Parse a record character by character and return its fields and the final parser state."""
    fields, state = [""], "start"
    for character in text:
        if state == "quoted":
            if character == '"':
                state = "closed"
            else:
                fields[-1] += character
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif state == "closed" and character != '"':
            return fields, "broken"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        else:
            fields[-1] += character
            state = "plain"
    return fields, state


def parse_fields(record: str) -> list[str] | None:
    fields, state = scan_record(record)
    return None if state in ("quoted", "broken") else fields


def assemble_records(lines: list[str]) -> list[tuple[int, str]]:
    """Join lines into records while a quote is open, falling back to a single line if the result is malformed."""
    records, start = [], 0
    while start < len(lines):
        end = start + 1
        while (
            end < len(lines) and scan_record("\n".join(lines[start:end]))[1] == "quoted"
        ):
            end += 1
        if parse_fields("\n".join(lines[start:end]).removesuffix("\r")) is None:
            end = start + 1
        records.append((start, "\n".join(lines[start:end]).removesuffix("\r")))
        start = end
    return records


def test_split_fields_matches_reference_parser_for_all_short_records(spark):
    records = [
        "".join(chars)
        for size in range(7)
        for chars in itertools.product('a,"\n ', repeat=size)
    ]
    record = col("record")
    actual = make_dataframe(
        spark, "record string", [(text,) for text in records]
    ).select(
        record,
        when(has_valid_field_count(record), split_fields(record)),
        has_valid_field_count(record, at_most=3),
    )
    for text, fields, within_field_limit in actual.collect():
        assert fields == parse_fields(text), repr(text)
        assert within_field_limit == (fields is not None and len(fields) <= 3), repr(
            text
        )


def test_parses_large_field_with_escaped_quotes(spark):
    text = 'a "b",\n' * 200_000
    df = make_dataframe(
        spark, "record string", [('1,"' + text.replace('"', '""') + '",2',)]
    )
    assert df.select(split_fields(col("record"))).first()[0] == ["1", text, "2"]


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "int",
            {"+007": 7, "-2147483648": -(2**31), "0" * 30 + "1": 1},
            ["2147483648", "1.0", " 1", "1\n", "١", "+", ""],
        ),
        (
            "double",
            {"5.": 5.0, "-.5E+1": -5.0, "1e-999": 0.0},
            ["1e999", "NaN", "inf", "1f", "0x1p1", "1e", ".", "1 "],
        ),
    ],
)
def test_numeric_parsing_is_strict(spark, data_type, readable, unreadable):
    df = make_dataframe(
        spark, "text string", [(text,) for text in [*readable, *unreadable]]
    )
    actual = dict(df.select("text", parse_field(col("text"), data_type)).collect())
    assert actual == {**readable, **dict.fromkeys(unreadable)}


def test_preserves_bytes_and_line_numbers_across_splits(spark, tmp_path):
    rng = random.Random(1)
    files = {
        number: [
            bytes(rng.choices(b'a,"\r\x93\xe9\x00\xff', k=rng.randrange(40)))
            for _ in range(size)
        ]
        for number, size in [(2, 400), (10, 1), (11, 30)]
    }
    for number, lines in files.items():
        (tmp_path / f"sales [new] {number}.csv").write_bytes(b"\n".join(lines) + b"\n")
    expected = [
        (number, line_no, line)
        for number, lines in files.items()
        for line_no, line in enumerate(lines)
    ]
    with configured(spark, SMALL_PARTITIONS_CONF):
        lines, paths, _ = read_delivery(spark, str(tmp_path))
        assert_same_rows(with_file_numbers(lines, paths), expected)


def test_files_are_identified_by_full_path(spark, tmp_path):
    names = [
        "north-1.csv",
        "south-01.csv",
        "a+b 100%.csv",
        "north/a+b 100%.csv",
        f"{10**30}.csv",
    ]
    (tmp_path / "north").mkdir()
    for name in names:
        (tmp_path / name).write_text(name)
    (tmp_path / "1.csv.gz").write_bytes(gzip.compress(b"1.csv.gz"))
    lines, paths, _ = read_delivery(spark, str(tmp_path))
    actual = lines.join(paths, "file_id").select("path", col("content").cast("string"))
    assert_same_rows(
        actual, [(f"file:{tmp_path}/{name}", name) for name in [*names, "1.csv.gz"]]
    )

    processed_paths = paths.filter(col("path").contains("/north"))
    delivery = read_delivery(spark, str(tmp_path), processed_paths)
    assert {row.content.decode() for row in delivery.lines.collect()} == {
        *names[1:3],
        names[4],
        "1.csv.gz",
    }
    assert_same_rows(delivery.skipped, processed_paths)


def test_processed_files_older_than_all_new_files_are_not_reopened(spark, tmp_path):
    (tmp_path / "1.csv.gz").write_bytes(gzip.compress(b"old"))
    processed_paths = read_delivery(spark, str(tmp_path)).paths
    (tmp_path / "1.csv.gz").write_bytes(b"no longer readable")
    os.utime(tmp_path / "1.csv.gz", (1000, 1000))
    (tmp_path / "2.csv").write_bytes(b"new")
    assert [
        row.content
        for row in read_delivery(spark, str(tmp_path), processed_paths).lines.collect()
    ] == [b"new"]


def test_delivery_paths_sort_in_natural_order(spark):
    expected = [
        "z/s-2025-1-15.csv",
        "a/s-2025-2-1.csv",
        "2025-02/s-9.csv",
        "2025-10/s-1.csv",
        f"s-{10**19}.csv",
    ]
    paths = make_dataframe(spark, "path string", zip(reversed(expected))).orderBy(
        natural_sort_key(col("path"))
    )
    assert [row.path for row in paths.collect()] == expected


@pytest.mark.parametrize(
    "wrong",
    [
        {"encoding": "utf-16"},
        {"separator": '"'},
        {"quote": ""},
        {"date_form": "d/M/yy"},
    ],
)
def test_invalid_csv_format_raises(wrong):
    with pytest.raises(ValueError):
        CsvFormat(**wrong)


def test_unclosed_quote_affects_only_one_record(spark, tmp_path):
    records = [
        "a,b",
        '1,"never closed',
        *["2,plain"] * 3000,
        '3,"two\nlines"',
        '4,"open at the end',
        "5,last",
    ]
    (tmp_path / "crawl.csv").write_text("\n".join(records))
    assert [
        row.content for row in sorted(read_records(spark, str(tmp_path)).collect())
    ] == records


def test_reads_multiline_records_across_splits(spark, tmp_path, as_if_large):
    rng = random.Random(2)
    files = [
        ["".join(rng.choices('aé,,""\r', k=rng.randrange(7))) for _ in range(size)]
        + [',"left open', "to the end"]
        for size in (900, 0, 200)
    ]
    for number, lines in zip((9, 10, 11), files):
        (tmp_path / f"crawl-{number}.csv").write_bytes("\n".join(lines).encode())
    expected = [
        (file_id, *record)
        for file_id, lines in enumerate(files, 1)
        for record in assemble_records(lines)
    ]
    with configured(spark, SMALL_PARTITIONS_CONF):
        assert_same_rows(read_records(spark, str(tmp_path)), expected)


def test_normalizes_headers_to_unique_identifiers(spark):
    records = make_dataframe(
        spark,
        RECORD_SCHEMA,
        [(2, 0, "other"), (1, 0, '﻿Product ID,,"a, b",seq,product_id')],
    )
    assert list(read_headers(records).titles) == [
        "product_id",
        "column_2",
        "a_b",
        "seq_4",
        "product_id_5",
        "other",
    ]


def test_type_inference_scans_all_rows_and_ignores_missing_values(spark):
    rows = [(1, line_no, "1,1,1,NA") for line_no in range(1, 500)] + [
        (2, 1, "null,4.0,x"),
        (2, 2, "x,x,x,x,x"),
    ]
    types = infer_types(
        split_records(make_dataframe(spark, RECORD_SCHEMA, rows), 4), list("abcd")
    ).orderBy("ordinal")
    assert [row.inferred_type for row in types.collect()] == [
        "bigint",
        "double",
        "string",
        "double",
    ]


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(
    st.lists(
        st.tuples(
            st.none() | st.text() | st.text(' ,"\\\r\n\t\0#NA'),
            st.floats(allow_nan=False),
        ),
        min_size=60,
        max_size=120,
    )
)
def test_export_round_trips_values(spark, tmp_path_factory, values):
    rows = [(index, text, number, text) for index, (text, number) in enumerate(values)]
    output_dir = str(tmp_path_factory.mktemp("export") / "csv")
    exported = write_indexed_csv(
        make_dataframe(spark, "row_no bigint, a string, b double, c string", rows),
        output_dir,
        "row_no",
    )
    assert sorted(collect_tuples(exported)) == [
        (index, a or None, b, c or None) for index, a, b, c in rows
    ]


def test_stdlib_reader_parses_export_with_headers_and_sorted_rows(
    spark, tmp_path, as_if_large
):
    df = spark.range(500).select(
        lit('a,"b"\nc').alias("text"), (col("id") * 7919 % 500).alias("row_no")
    )
    write_indexed_csv(df, str(tmp_path / "csv"), "row_no")
    files = sorted(Path(tmp_path, "csv").glob("*.csv"))
    actual = []
    for path in files:
        with path.open(newline="") as csv_file:
            header, *records = csv.reader(csv_file)
        assert header == ["", "text"]
        actual += records
    assert len(files) > 1
    assert actual == [[str(number), 'a,"b"\nc'] for number in range(500)]
