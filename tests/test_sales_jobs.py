"""Test the sales jobs on real CSV files. All order lines, including the corrupt ones, are synthetic."""

from pathlib import Path

import pytest
from tallyroom.plans.sales import corrections, jobs
from tallyroom.plans.sales.queries import preview_order_lines
from tallyroom.plans.sales.totals import CategoryTotals
from tallyroom.schemas import ORDER_LINES
from tallyroom.sources.journal import Journal
from tallyroom.sources.tables import read_table
from tallyroom.spec import Table
from tests.awkward import write_sales_file, make_sales_line
from tests.support import (
    assert_same_rows,
    make_dataframe,
    stopping_before_finish,
    collect_tuples,
)


@pytest.fixture
def inbox(tmp_path) -> Path:
    input_dir = tmp_path / "inbox"
    quoted_line = make_sales_line(product_name='"Caf\xe9 \x93mug\x94, 4"""') + b"\r"
    write_sales_file(
        input_dir,
        1,
        quoted_line,
        make_sales_line(row_id="2"),
        make_sales_line(row_id="2"),
    )
    write_sales_file(
        input_dir,
        2,
        make_sales_line(row_id="3"),
        make_sales_line(ship_date="2/30/2016"),
        b"",
    )
    write_sales_file(input_dir, 3)
    return input_dir


EXPECTED_RECONCILIATION = [
    (1, "loaded", 3, 0, None, 3, 6),
    (2, "rejected", 3, 2, 2, 0, 0),
    (3, "loaded", 0, 0, None, 0, 0),
]


def test_merge_corrections_keeps_latest_by_file_date(spark, tmp_path):
    for file_date, sales in {
        "2025-1-15": "1",
        "2025-2-1": "2",
        "2024-12-31": "3",
    }.items():
        write_sales_file(tmp_path / "inbox", file_date, make_sales_line(sales=sales))
    merged = corrections.merge_corrections(
        make_dataframe(spark, ORDER_LINES.schema, []),
        f"{tmp_path}/inbox",
        f"{tmp_path}/out",
    )
    assert collect_tuples(merged.select("sales")) == [(2.0,)]


def test_load_and_report_writes_all_reports_with_sorted_rankings(
    spark, inbox, tmp_path
):
    high_value_lines = [
        make_sales_line(
            city=f"City {n}", product_name=f"Item {n}", sales=str(20_000 + n)
        )
        for n in range(9)
    ]
    write_sales_file(inbox, 4, *high_value_lines)
    write_sales_file(
        inbox, 5, make_sales_line(sales="-1", order_date="1/2/2017", ship_mode="Ground")
    )
    summary = jobs.load_and_report(spark, str(inbox), str(tmp_path / "out"))
    audit = dict(
        summary.filter("report = 'audit'").select("measure", "value").collect()
    )
    assert audit == {
        "lines": 13,
        "negative_lines": 1,
        "unique_rows": 2,
        "duplicate_rows": 11,
    }

    run = Journal(spark, str(tmp_path / "out")).latest()
    row_counts = {
        name: run.read(name).count()
        for name in ("schema", "preview", "lines_in_period", "first_class_shipments")
    }
    assert row_counts == {
        "schema": 23,
        "preview": 3,
        "lines_in_period": 12,
        "first_class_shipments": 12,
    }
    assert [row.product_name for row in run.read("top_products").collect()] == [
        "Item 8",
        "Item 7",
        "Item 6",
    ]
    assert [
        row.rank_no for row in run.read("high_sales_low_profit_cities").collect()
    ] == list(range(1, 10))


def test_deduplicate_lines_writes_conflicts_to_separate_output(spark, tmp_path):
    versions = [
        (1, 1.0),
        (1, 1.0),
        (1, 2.0),
        (2, 1.0),
        (2, 1.0),
        (None, 1.0),
        (None, 2.0),
    ]
    deduplicated = corrections.deduplicate_lines(
        make_dataframe(spark, "row_id bigint, sales double", versions), str(tmp_path)
    )
    run = Journal(spark, str(tmp_path)).latest()
    assert_same_rows(
        deduplicated.filter("conflict"), [(1, 1.0, 2, True), (1, 2.0, 1, True)]
    )
    assert_same_rows(run.read("conflicts"), [(1, 1.0, 2), (1, 2.0, 1)])
    assert_same_rows(run.read("sales").drop("copies"), set(versions))


def test_category_totals_count_each_file_exactly_once(spark, inbox, tmp_path):
    existing_lines = make_dataframe(
        spark, ORDER_LINES.schema, [{"category": "Pets", "sales": 0.004}, {}]
    )
    totals = CategoryTotals(spark, str(tmp_path / "totals"))
    totals.start_from(existing_lines)
    with stopping_before_finish():
        totals.add_delivery(str(inbox))
    assert totals.add_delivery(str(inbox))
    assert not totals.add_delivery(str(inbox))

    write_sales_file(inbox, 4, make_sales_line(sales="0.001", profit=""))
    totals.start_from(existing_lines)
    assert totals.add_delivery(str(inbox))
    assert_same_rows(
        totals.report(),
        [("Pets", 5, 37.51, 3.75, 7.501, 12.5, 0.001), (None, 1, *[None] * 5)],
    )


def test_preview_returns_subset_of_order_lines(spark, data_dir):
    preview = preview_order_lines(spark, data_dir)
    lines = read_table(spark, data_dir, ORDER_LINES).select(*preview.columns)
    assert preview.count() == min(3, lines.count())
    assert preview.exceptAll(lines).isEmpty()
