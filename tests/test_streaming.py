"""Tests for incremental stream processing and failure recovery. All rows, including corrupt ones, are synthetic."""

import os
from collections.abc import Callable
from datetime import date
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tallyroom.plans.listings.sql import CLEANED_LISTINGS
from tallyroom.schemas import ORDER_ITEMS_TARGET, ORDERS_TARGET, LISTINGS
from tallyroom.sources import files
from tallyroom.sources.journal import Journal
from tallyroom.streaming import listings, shop
from tests.awkward import generate_edge_case_tables, write_sales_file
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_dataframe,
    stopping_before_finish,
    write_rows,
)


def run_with_interruptions(start_query: Callable[[], StreamingQuery]) -> None:
    """Fail a batch before the journal commit, then between the journal and checkpoint commits, then let it succeed."""
    with stopping_before_finish():
        start_query().awaitTermination()

    def commit_then_fail(spark, path, create_marker=files.create_marker):
        create_marker(spark, path)
        raise OSError("power cut")

    with patch.object(files, "create_marker", commit_then_fail), pytest.raises(
        StreamingQueryException
    ):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_fills_missing_values_and_deduplicates_across_batches(
    spark, tmp_path, awkward_dir
):
    input_dir = tmp_path / "inbox"
    out_dir = str(tmp_path / "out")
    rows = sorted(generate_edge_case_tables()["listings"], key=lambda row: row[0])
    batch_bounds = [0, 2, 40, 40, 60, len(rows)]
    for batch_index, (start, end) in enumerate(zip(batch_bounds, batch_bounds[1:])):
        write_rows(
            input_dir / f"{batch_index}.parquet", LISTINGS.schema, rows[start:end]
        )
        if batch_index == 1:
            run_with_interruptions(
                lambda: listings.start_cleaning_stream(spark, str(input_dir), out_dir)
            )
        else:
            listings.start_cleaning_stream(
                spark, str(input_dir), out_dir
            ).awaitTermination()
    assert_matches_sql(
        listings.read_cleaned_listings(spark, out_dir), CLEANED_LISTINGS, awkward_dir
    )

    write_rows(input_dir / "early.parquet", LISTINGS.schema, [{"row_no": 500}])
    with pytest.raises(StreamingQueryException, match="arrived after"):
        listings.start_cleaning_stream(
            spark, str(input_dir), out_dir
        ).awaitTermination()


def test_deduplicates_without_reading_previous_output_rows(
    spark, tmp_path, as_if_large
):
    input_dir = tmp_path / "inbox"
    out_dir = tmp_path / "out"
    write_rows(
        input_dir / "1.parquet", LISTINGS.schema, [{"row_no": 1, "title": "Hat"}]
    )
    listings.start_cleaning_stream(
        spark, str(input_dir), str(out_dir)
    ).awaitTermination()
    for path in out_dir.rglob("listings/*.parquet"):
        path.write_bytes(b"no longer readable")
    write_rows(
        input_dir / "2.parquet",
        LISTINGS.schema,
        [{"row_no": 2, "title": "Hat"}, {"row_no": 3, "title": "Cap"}],
    )
    listings.start_cleaning_stream(
        spark, str(input_dir), str(out_dir)
    ).awaitTermination()
    assert_same_rows(
        Journal(spark, str(out_dir)).latest().read("listings").select("row_no"), [(3,)]
    )


def test_routes_orders_by_first_failed_validation(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    out_dir = str(tmp_path / "out")
    run_date = date(2025, 1, 15)
    valid_order = {
        "order_id": 2,
        "customer_id": 1,
        "total_amount": Decimal(0),
        "use_default": True,
        "use_today": True,
    }
    cases = {
        "ok": {},
        "known_order": {"order_id": 1},
        "unknown_customer": {"order_id": 1, "customer_id": 9},
        "amount": {"customer_id": 9, "total_amount": Decimal(10**10)},
        "status": {
            "total_amount": Decimal(-1),
            "use_default": False,
            "status": "pending",
        },
        "required": {"use_default": False, "status": "pending", "use_today": False},
    }
    rows = [
        {**valid_order, **overrides, "entry_id": entry_id}
        for entry_id, overrides in enumerate(cases.values())
    ]
    lookup_dfs = make_dataframe(spark, "customer_id bigint", [(1,)]), make_dataframe(
        spark, "order_id bigint", [(1,)]
    )
    write_rows(input_dir / "1.parquet", ORDERS_TARGET.log.schema, rows[:2])
    run_with_interruptions(
        lambda: shop.start_order_validation_stream(
            str(input_dir), out_dir, *lookup_dfs, run_date
        )
    )
    write_rows(input_dir / "2.parquet", ORDERS_TARGET.log.schema, rows[2:])
    shop.start_order_validation_stream(
        str(input_dir), out_dir, *lookup_dfs, run_date
    ).awaitTermination()

    assert_same_rows(
        shop.read_validated_orders(spark, out_dir).select("entry_id", "verdict"),
        enumerate(cases),
    )
    valid_df = Journal(spark, out_dir).read_all(
        "passed", "entry_id bigint, order_date date, status string"
    )
    assert_same_rows(valid_df, [(0, run_date, "Pending")])


def test_joins_items_to_orders_regardless_of_arrival_order(
    spark, tmp_path, as_if_large
):
    orders_dir = tmp_path / "orders"
    items_dir = tmp_path / "items"
    out_dir = str(tmp_path / "out")
    products_df = make_dataframe(
        spark, "product_id bigint, product_name string", [(1, "Lamp")]
    )

    def write_batch(filename: str, order_ids: dict, item_keys: dict) -> None:
        order_rows = [
            {"entry_id": entry_id, "order_id": order_id}
            for entry_id, order_id in order_ids.items()
        ]
        write_rows(orders_dir / filename, ORDERS_TARGET.log.schema, order_rows)
        item_rows = [
            {
                "entry_id": entry_id,
                "order_id": order_id,
                "product_id": product_id,
                "use_default": True,
            }
            for entry_id, (order_id, product_id) in item_keys.items()
        ]
        write_rows(items_dir / filename, ORDER_ITEMS_TARGET.log.schema, item_rows)

    write_batch(
        "1.parquet",
        {1: 100, 2: None},
        {11: (100, 1), 12: (200, 1), 13: (None, 1), 14: (100, 9)},
    )
    run_with_interruptions(
        lambda: shop.start_order_item_join(
            str(orders_dir), str(items_dir), out_dir, products_df
        )
    )
    write_batch("2.parquet", {3: 200, 4: 100}, {15: (100, 1)})
    shop.start_order_item_join(
        str(orders_dir), str(items_dir), out_dir, products_df
    ).awaitTermination()

    matched_df = shop.read_matched_items(spark, out_dir).select(
        "item_entry_id", "order_entry_id", "product_name", "discount_pct"
    )
    assert_same_rows(
        matched_df,
        [(*pair, "Lamp", 0) for pair in [(11, 1), (11, 4), (12, 3), (15, 1), (15, 4)]],
    )
    assert_same_rows(
        Journal(spark, out_dir).read_all("orders", "order_entry_id bigint"),
        [(1,), (3,), (4,)],
    )
