"""Regression tests for the physical plans that keep reports efficient on large tables."""

import re

import pytest

from tallyroom.plans.listings import queries as listings
from tallyroom.plans.sales import queries as sales
from tallyroom.plans.shop import queries as shop
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (sales.lines_in_date_range, "LessThanOrEqual(order_date,2017-01-01)"),
        (sales.first_class_shipments, "EqualTo(ship_mode,First Class)"),
        (sales.negative_sales_lines, "LessThan(sales,0.0)"),
        (shop.customers_joined_in_year, "GreaterThanOrEqual(join_date,2024-01-01)"),
        (shop.costly_electronics, "GreaterThan(unit_price,2000.00)"),
        (shop.revenue_by_state_and_tier, "EqualTo(status,Delivered)"),
        (listings.top_rated_listings, "GreaterThan(ratings_count,100)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_dir, query, pushed):
    assert any(
        pushed in filters
        for filters in re.findall(
            r"PushedFilters: .*", get_physical_plan(query(spark, sample_dir))
        )
    )


@pytest.mark.parametrize(
    ("query", "columns", "shuffles"),
    [
        (sales.top_products_by_revenue, "product_name:string,sales:double", 1),
        (sales.category_sales_stats, "category:string,sales:double", 1),
        (sales.top_customers_by_orders, "order_id:string,customer_name:string", 2),
        (shop.high_priced_categories, "category:string,unit_price:decimal(10,2)", 1),
    ],
)
def test_reports_use_single_scan_with_column_pruning_and_partial_aggregation(
    spark, sample_dir, query, columns, shuffles
):
    plan = get_physical_plan(query(spark, sample_dir))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [columns]
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == shuffles
    assert "partial_" in plan


def test_top_k_queries_avoid_full_sort(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        sales.top_customers_by_profit(spark, sample_dir)
    )
    assert "row_number(), 3, Partial" in get_physical_plan(
        sales.top_products_per_region(spark, sample_dir)
    )


def test_forward_fill_shuffles_only_range_summary_to_single_partition(
    spark, sample_dir
):
    plan = get_physical_plan(listings.fill_variations_forward(spark, sample_dir))
    exchange_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: SinglePartition", plan
    )
    assert [re.findall(r"(\w+)#", columns) for columns in exchange_inputs] == [
        ["_range", "variations", "source_row_no"]
    ]


@pytest.mark.parametrize(
    "query",
    [
        shop.order_item_details,
        shop.customers_with_any_orders,
        shop.revenue_by_state_and_tier,
        shop.check_foreign_keys,
    ],
)
def test_large_joins_avoid_broadcasts_cartesian_products_and_python_udfs(
    spark, sample_dir, as_if_large, query
):
    assert not re.search(
        "Broadcast|Cartesian|Python", get_physical_plan(query(spark, sample_dir))
    )
