"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    lit,
    log1p,
    percentile_approx,
    stddev_pop,
    struct,
    unix_date,
)

from tallyroom.functions.money import exact_sum, total_to_double
from tallyroom.sources.journal import Journal
from tallyroom.sources.scratch import materialize

RFM_COLUMNS = ("recency_days", "orders_count", "revenue")


def run_segmentation(
    order_lines: DataFrame, output_path: str, num_segments: int = 5
) -> DataFrame:
    """Return each customer's RFM metrics and ``group_no``, and write each segment's size and median metrics."""
    with Journal(order_lines.sparkSession, output_path).new_entry() as run:
        customers = run.write(
            "customers", assign_segments(compute_rfm_metrics(order_lines), num_segments)
        )
        medians = [
            percentile_approx(name, 0.5, 1000).alias(f"typical_{name}")
            for name in RFM_COLUMNS
        ]
        run.write(
            "groups",
            customers.groupBy("group_no").agg(count("*").alias("customers"), *medians),
        )
    return customers


def compute_rfm_metrics(order_lines: DataFrame) -> DataFrame:
    """Return each customer's recency, order count and revenue. Recency is in days before the latest order overall."""
    valid_lines = order_lines.filter(isnotnull("customer_id") & isnotnull("order_date"))
    customers = materialize(
        valid_lines.groupBy("customer_id").agg(
            F.max(unix_date("order_date")).alias("last_day"),
            count_distinct("order_id").alias("orders_count"),
            coalesce(total_to_double(exact_sum("sales", order_lines)), lit(0.0)).alias(
                "revenue"
            ),
        )
    )
    latest_day = customers.agg(F.max("last_day")).first()[0] or 0
    return customers.withColumn("recency_days", latest_day - col("last_day")).select(
        "customer_id", *RFM_COLUMNS
    )


def assign_segments(rfm_df: DataFrame, num_segments: int) -> DataFrame:
    """Add ``group_no`` using k-means, numbering the segments by descending revenue.

    The metrics are log-transformed and standardised, so that a few very large customers neither form
    singleton clusters nor dominate the other features.
    """
    log_metrics = [log1p(greatest(name, lit(0))) for name in RFM_COLUMNS]
    moments = rfm_df.agg(
        *(struct(avg(metric), stddev_pop(metric)) for metric in log_metrics)
    ).first()
    if not any(stddev for _, stddev in moments):
        return rfm_df.withColumn("group_no", lit(1))

    scaled = [
        (metric - mean) / (stddev or 1.0)
        for metric, (mean, stddev) in zip(log_metrics, moments)
    ]
    features_df = rfm_df.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=num_segments, seed=1, maxIter=20, tol=0.01).fit(features_df)
    revenues = [
        centroid[RFM_COLUMNS.index("revenue")] for centroid in model.clusterCenters()
    ]
    ranked_clusters = sorted(
        range(len(revenues)), key=revenues.__getitem__, reverse=True
    )
    group_no = array_position(lit(ranked_clusters), col("prediction")).cast("int")
    return model.transform(features_df).select(
        *rfm_df.columns, group_no.alias("group_no")
    )
