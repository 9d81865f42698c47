"""Entry points that run the models on a data folder containing ``order_lines`` and ``listings``.

Each job writes to ``output``, which defaults to a scratch folder that is removed when the application ends.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyroom.models.forecast import forecast_revenue
from tallyroom.models.losses import predict_losses
from tallyroom.models.ratings import impute_ratings
from tallyroom.models.segments import run_segmentation
from tallyroom.schemas import LISTINGS, ORDER_LINES
from tallyroom.sources.scratch import new_scratch_path
from tallyroom.sources.tables import read_table


def predict_loss_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scored_from: date = date(2018, 1, 1),
) -> DataFrame:
    """Predict the loss probability of each order line from ``scored_from`` onward, training on earlier lines."""
    return predict_losses(
        read_table(spark, data_dir, ORDER_LINES),
        output or new_scratch_path(spark),
        scored_from,
    )


def impute_listing_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every listing's rating, imputing missing values from its seller, comments and offer."""
    return impute_ratings(
        read_table(spark, data_dir, LISTINGS), output or new_scratch_path(spark)
    )


def segment_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each customer to one of five segments by recency, frequency and monetary value (RFM)."""
    return run_segmentation(
        read_table(spark, data_dir, ORDER_LINES), output or new_scratch_path(spark)
    )


def forecast_category_revenue(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_year: int = 2015,
    last_year: int = 2018,
) -> DataFrame:
    """Forecast monthly revenue per category for ``last_year``, alongside actuals, and for the following year."""
    order_lines = read_table(spark, data_dir, ORDER_LINES)
    return forecast_revenue(
        order_lines, output or new_scratch_path(spark), first_year, last_year
    )
