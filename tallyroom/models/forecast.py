"""One-year-ahead forecast of monthly revenue per category.

Annual revenue is extrapolated from a linear trend over the category's prior years, then distributed across months
using a seasonal index pooled over all categories, since a few years are too little data for per-category seasonality.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    make_date,
    map_from_entries,
    month,
    regr_intercept,
    sequence,
    struct,
    trunc,
    try_divide,
    try_element_at,
    when,
    year,
)

from tallyroom.functions.dates import in_year_range
from tallyroom.functions.money import exact_sum, total_to_double
from tallyroom.sources.journal import Journal
from tallyroom.sources.scratch import materialize


def forecast_revenue(
    order_lines: DataFrame, output: str, first_year: int, last_year: int
) -> DataFrame:
    """Forecast ``last_year`` (as a backtest) and the following year, each using only prior years.

    The ``error`` output compares the backtest with a baseline that predicts the category's prior mean monthly revenue.
    """
    if first_year >= last_year:
        raise ValueError("a forecast needs at least one year before the test year")
    with Journal(order_lines.sparkSession, output).new_entry() as run:
        history = materialize(
            compute_monthly_revenue(order_lines, first_year, last_year)
        )
        forecast = run.write(
            "forecast", _forecast_revenue(history, [last_year, last_year + 1])
        )
        abs_errors = {
            name: F.abs(col(f"{name}_revenue") - col("actual_revenue"))
            for name in ("forecast", "baseline")
        }
        run.write(
            "error",
            forecast.agg(
                *(
                    F.sum(error).alias(f"{name}_error")
                    for name, error in abs_errors.items()
                )
            ),
        )
    return forecast.drop("baseline_revenue")


def compute_monthly_revenue(
    order_lines: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return ``revenue`` per category for every ``year`` and ``month`` in the period, with 0 for months without sales."""
    period_lines = order_lines.filter(
        isnotnull("category") & in_year_range(col("order_date"), first_year, last_year)
    )
    grouped = period_lines.groupBy(
        "category", trunc("order_date", "month").alias("start")
    )
    monthly_totals = grouped.agg(
        total_to_double(exact_sum("sales", order_lines)).alias("revenue")
    )
    revenue_by_month = map_from_entries(collect_list(struct("start", "revenue")))
    series = monthly_totals.groupBy("category").agg(revenue_by_month.alias("by_month"))
    calendar = sequence(
        lit(date(first_year, 1, 1)),
        lit(date(last_year, 12, 1)),
        expr("INTERVAL 1 MONTH"),
    )
    return series.withColumn("start", explode(calendar)).select(
        "category",
        year("start").alias("year"),
        month("start").alias("month"),
        coalesce(try_element_at("by_month", "start"), lit(0.0)).alias("revenue"),
    )


def _forecast_revenue(history: DataFrame, target_years: list[int]) -> DataFrame:
    history_by_target = history.withColumn("target", explode(lit(target_years)))
    prior_revenue = when(col("year") < col("target"), col("revenue"))

    monthly_stats = history_by_target.groupBy("category", "target", "month").agg(
        F.max(when(col("year") == col("target"), col("revenue"))).alias(
            "actual_revenue"
        ),
        coalesce(
            regr_intercept(prior_revenue, col("year") - col("target")),
            avg(prior_revenue),
        ).alias("trend"),
        avg(prior_revenue).alias("mean"),
    )
    pooled = history_by_target.groupBy("target", "month").agg(
        greatest(F.sum(prior_revenue), lit(0.0)).alias("pooled")
    )
    seasonal_index = try_divide(
        "pooled", avg("pooled").over(Window.partitionBy("target"))
    )
    seasonality = pooled.select(
        "target", "month", coalesce(seasonal_index, lit(1.0)).alias("season")
    )

    year_window = Window.partitionBy("category", "target")
    return monthly_stats.join(broadcast(seasonality), ["target", "month"]).select(
        "category",
        make_date("target", "month", lit(1)).alias("month_start"),
        "actual_revenue",
        (greatest(avg("trend").over(year_window), lit(0.0)) * col("season")).alias(
            "forecast_revenue"
        ),
        avg("mean").over(year_window).alias("baseline_revenue"),
    )
