"""Tests that compare sketch-based approximations with exact results."""

import pandas as pd

from tallyroom.plans.listings.queries import MEASURES, approx_fill_listing_medians
from tallyroom.plans.sales.queries import (
    approx_customers_per_region,
    approx_sales_quantiles,
)
from tests.support import connect_duckdb


def test_approx_customer_counts_are_within_five_percent(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        exact = connection.sql(
            """SELECT region, period, count(*), count(DISTINCT customer_id)
            FROM (SELECT *, unnest([coalesce(strftime(order_date, '%Y'), 'undated'), 'all']) AS period FROM order_lines)
            GROUP BY ALL"""
        ).fetchall()
    estimates = {
        row[:3]: row.approx_customers
        for row in approx_customers_per_region(spark, data_dir).collect()
    }
    assert set(estimates) == {row[:3] for row in exact}
    assert all(abs(estimates[row[:3]] - row[3]) <= 0.05 * row[3] for row in exact)


def test_approx_quantiles_are_input_values_within_half_percent_rank_error(
    spark, data_dir
):
    with connect_duckdb(data_dir) as connection:
        by_category = connection.sql(
            "SELECT category, list(sales) FROM order_lines WHERE sales IS NOT NULL GROUP BY ALL"
        )
        sales = dict(by_category.fetchall())
    estimates = approx_sales_quantiles(spark, data_dir).collect()
    assert len(estimates) == len({row[:2] for row in estimates}) == 5 * len(sales)
    for category, percentile, count, quantile in estimates:
        values = sales[category]
        assert count == len(values) and quantile in values
        assert (
            100 * sum(value <= quantile for value in values)
            >= (percentile - 0.5) * count
        )
        assert (
            100 * sum(value < quantile for value in values)
            <= (percentile + 0.5) * count
        )


def test_median_imputation_uses_one_value_within_one_percent_rank_error(
    spark, data_dir
):
    original = (
        pd.read_parquet(f"{data_dir}/listings.parquet")
        .set_index("row_no")
        .sort_index()[list(MEASURES)]
    )
    imputed = (
        approx_fill_listing_medians(spark, data_dir)
        .toPandas()
        .set_index("row_no")
        .sort_index()
    )
    assert list(imputed.missing_cells) == list(original.isna().sum(axis=1))
    for name in MEASURES:
        non_null = original[name].dropna()
        assert list(imputed[name][non_null.index]) == list(non_null)
        fill_values = set(imputed[name].drop(non_null.index))
        assert len(fill_values) <= 1
        assert all(
            (non_null <= value).mean() >= 0.49 <= (non_null >= value).mean()
            for value in fill_values
        )
