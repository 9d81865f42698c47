"""Test the models for holdout accuracy, target leakage and edge-case handling."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, lit, mode, when

from tallyroom.models import queries
from tallyroom.models.forecast import forecast_revenue
from tallyroom.models.losses import predict_losses
from tallyroom.models.ratings import estimate_ratings
from tallyroom.schemas import LISTINGS, ORDER_LINES
from tallyroom.sources.journal import Journal
from tallyroom.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_dataframe,
    sample_data_path,
)

NEW_YEAR = date(2018, 1, 1)


def read_latest_output(spark, output_dir, name):
    return Journal(spark, str(output_dir)).latest().read(name)


def test_every_holdout_line_has_a_loss_probability(spark, data_dir):
    scores = queries.predict_loss_lines(spark, data_dir)
    expected_sql = "SELECT row_id, order_id, product_id, profit < 0 AS is_loss FROM order_lines WHERE year(order_date) >= 2018"
    assert_matches_sql(scores.drop("loss_probability"), expected_sql, data_dir)
    assert all(0 <= row.loss_probability <= 1 for row in scores.collect())


def test_loss_model_beats_baseline_without_target_leakage(spark, sample_dir, tmp_path):
    lines = read_table(spark, sample_dir, ORDER_LINES)
    scores = predict_losses(lines, str(tmp_path), NEW_YEAR)
    labeled = scores.dropna(subset="is_loss").toPandas()
    base_rate = (
        lines.where(col("order_date") < NEW_YEAR)
        .agg(avg((col("profit") < 0).cast("int")))
        .first()[0]
    )
    mse = ((labeled.loss_probability - labeled.is_loss) ** 2).mean()
    assert mse < 0.35 * ((base_rate - labeled.is_loss) ** 2).mean()
    assert read_latest_output(
        spark, tmp_path, "error"
    ).first().mean_squared_error == pytest.approx(mse)

    masked_lines = lines.withColumn(
        "profit", when(col("order_date") < NEW_YEAR, col("profit"))
    )
    assert_same_rows(
        predict_losses(masked_lines, str(tmp_path), NEW_YEAR).drop("is_loss"),
        scores.drop("is_loss"),
    )


def test_every_listing_has_a_predicted_rating_in_range(spark, data_dir):
    ratings = queries.impute_listing_ratings(spark, data_dir)
    expected_sql = (
        "SELECT row_no, if(isnan(rating), NULL, rating) AS rating FROM listings"
    )
    assert_matches_sql(ratings.select("row_no", "rating"), expected_sql, data_dir)
    for _, rating, predicted, imputed in ratings.collect():
        assert 1 <= predicted <= 5 and imputed == (
            predicted if rating is None else rating
        )


def test_rating_model_beats_baseline_without_target_leakage(
    spark, sample_dir, tmp_path
):
    estimates = queries.impute_listing_ratings(spark, sample_dir, str(tmp_path))
    rated = estimates.where("rating BETWEEN 1 AND 5").toPandas()
    rmse = math.sqrt(((rated.predicted_rating - rated.rating) ** 2).mean())
    assert rmse < 0.75 * rated.rating.std()
    assert read_latest_output(
        spark, tmp_path, "error"
    ).first().root_mean_squared_error == pytest.approx(rmse)

    listings = read_table(spark, sample_dir, LISTINGS)
    is_selected = (
        col("product_id")
        == listings.where("rating BETWEEN 3 AND 5").agg(mode("product_id")).first()[0]
    )
    perturbed = estimate_ratings(
        listings.withColumn("rating", when(is_selected, 1.0).otherwise(col("rating")))
    )
    selected_keys = listings.where(is_selected).select("row_no")
    actual, expected = (
        df.join(selected_keys, "row_no").select("row_no", "predicted_rating")
        for df in (perturbed, estimates)
    )
    assert_same_rows(actual, expected)


def test_every_customer_has_rfm_metrics_and_a_segment(spark, data_dir):
    customers = queries.segment_customers(spark, data_dir)
    expected_sql = """
        SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days,
            count(DISTINCT order_id) AS orders_count,
            coalesce(sum(sales::VARCHAR::DECIMAL(34, 4)), 0)::DOUBLE AS revenue
        FROM order_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id"""
    assert_matches_sql(customers.drop("group_no"), expected_sql, data_dir)
    assert {row.group_no for row in customers.collect()} <= {1, 2, 3, 4, 5}


def test_segments_have_low_within_cluster_variance_and_are_ranked_by_revenue(
    spark, sample_dir, tmp_path
):
    customers = queries.segment_customers(spark, sample_dir, str(tmp_path)).toPandas()
    log_features = np.log1p(
        customers[["recency_days", "orders_count", "revenue"]].clip(lower=0)
    )
    standardized = (log_features - log_features.mean()) / log_features.std(ddof=0)
    squared_deviations = (
        standardized - standardized.groupby(customers.group_no).transform("mean")
    ) ** 2
    assert (
        squared_deviations.to_numpy().sum() < 0.35 * (standardized**2).to_numpy().sum()
    )
    assert list(
        standardized.revenue.groupby(customers.group_no).mean().sort_values().index
    ) == [5, 4, 3, 2, 1]
    segment_sizes = dict(
        read_latest_output(spark, tmp_path, "groups")
        .select("group_no", "customers")
        .collect()
    )
    assert segment_sizes == customers.group_no.value_counts().to_dict()


def test_forecast_covers_24_months_per_category(spark, data_dir):
    forecast = queries.forecast_category_revenue(spark, data_dir)
    expected_sql = """
        WITH sold AS (SELECT category, date_trunc('month', order_date)::DATE AS month_start, sales FROM order_lines
            WHERE category IS NOT NULL AND year(order_date) BETWEEN 2015 AND 2018),
        calendar AS (SELECT DISTINCT category,
            unnest(range(DATE '2018-01-01', DATE '2020-01-01', INTERVAL 1 MONTH))::DATE AS month_start FROM sold)
        SELECT category, month_start,
            if(year(month_start) = 2018, coalesce(sum(sales::VARCHAR::DECIMAL(34, 4)), 0), NULL)::DOUBLE
                AS actual_revenue
        FROM calendar LEFT JOIN sold USING (category, month_start) GROUP BY category, month_start"""
    assert_matches_sql(forecast.drop("forecast_revenue"), expected_sql, data_dir)
    assert all(math.isfinite(row.forecast_revenue) for row in forecast.collect())


@pytest.mark.parametrize(("scale", "error_share"), [("sf0.01", 0.8), ("sf0.1", 0.7)])
def test_forecast_beats_monthly_mean_baseline_without_target_leakage(
    spark, tmp_path, scale, error_share
):
    sample_dir = sample_data_path(scale)
    lines = read_table(spark, sample_dir, ORDER_LINES)
    holdout_forecast = forecast_revenue(lines, str(tmp_path), 2015, 2018).dropna()
    train_pdf = pd.read_parquet(f"{sample_dir}/order_lines.parquet").query(
        "order_date < @NEW_YEAR"
    )
    holdout_pdf = holdout_forecast.toPandas()
    baseline = holdout_pdf.category.map(train_pdf.groupby("category").sales.sum() / 36)
    errors = [
        (holdout_pdf.actual_revenue - predicted).abs().sum()
        for predicted in (holdout_pdf.forecast_revenue, baseline)
    ]
    assert errors[0] < error_share * errors[1]
    assert list(read_latest_output(spark, tmp_path, "error").first()) == pytest.approx(
        errors
    )

    masked_lines = lines.withColumn(
        "sales", when(col("order_date") < NEW_YEAR, col("sales"))
    )
    masked_forecast = forecast_revenue(masked_lines, str(tmp_path), 2015, 2018).dropna()
    assert_same_rows(
        masked_forecast.drop("actual_revenue"), holdout_forecast.drop("actual_revenue")
    )


def test_forecast_extrapolates_linear_trend_and_seasonality_exactly(spark, tmp_path):
    sales = {
        date(year, month, 1): float((year - 2010) * month)
        for year in range(2015, 2020)
        for month in range(1, 13)
    }
    lines = make_dataframe(
        spark, "order_date date, sales double", sales.items()
    ).withColumn("category", lit("Pets"))
    forecast = forecast_revenue(lines, str(tmp_path), 2015, 2018).select(
        "month_start", "forecast_revenue"
    )
    assert_same_rows(
        forecast, [(day, amount) for day, amount in sales.items() if day >= NEW_YEAR]
    )
