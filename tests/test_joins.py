import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tallyroom.operators.joins import join_dimensions, lookup_join, left_join_children
from tests.support import assert_same_rows, configured, get_physical_plan


@pytest.fixture
def orders(spark):
    """Return skewed orders: a third have customer 7, a third have a null key, and some have unmatched keys."""
    customer = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1200 END")
    return spark.range(9000).select(
        col("id").alias("order"), customer.alias("customer")
    )


@pytest.fixture
def customers(spark):
    return spark.range(1000).select(
        col("id").alias("customer"), (col("id") * 2).alias("detail")
    )


def largest_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join_and_reduces_skew(
    orders, customers, as_if_large, how
):
    baseline = orders.join(customers, "customer", how)
    joined = lookup_join(orders, customers, "customer", how)
    assert joined.columns == baseline.columns
    assert_same_rows(joined, baseline)
    assert (
        largest_partition_fraction(joined) < 0.2 < largest_partition_fraction(baseline)
    )


def test_left_join_children_reduces_right_side_skew(orders, customers, as_if_large):
    joined = left_join_children(customers, orders, "customer")
    assert_same_rows(joined, customers.join(orders, "customer", "left"))
    assert largest_partition_fraction(joined) < 0.25


def test_lookup_join_broadcasts_only_within_threshold(spark, orders, customers):
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(orders, customers, "customer")
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert "Broadcast" not in get_physical_plan(
            lookup_join(orders, customers, "customer")
        )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_large_lookup_table_is_prefiltered_with_broadcast_semi_join(spark, orders, how):
    lookup_df = spark.range(2_000_000).select(
        (col("id") * 7).alias("customer"), col("id").alias("detail")
    )
    joined = lookup_join(orders, lookup_df, "customer", how)
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(joined)
    assert_same_rows(joined, orders.join(lookup_df, "customer", how))


@pytest.mark.parametrize(("kept", "is_broadcast"), [(10, True), (100, False)])
def test_filtered_table_is_broadcast_based_on_measured_size(
    spark, orders, kept, is_broadcast
):
    lookup_df = (
        spark.range(500)
        .filter(col("id") < kept)
        .select(col("id").alias("customer"), lit("text"))
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        joined = lookup_join(orders, lookup_df, "customer", "left")
        assert ("Broadcast" in get_physical_plan(joined)) == is_broadcast
        assert_same_rows(joined, orders.join(lookup_df, "customer", "left"))


def test_only_large_dimension_join_shuffles_and_excludes_other_dimension_columns(
    spark, orders, customers
):
    facts = orders.withColumn("shop", col("order") % 200)
    shops = spark.range(200).select(
        col("id").alias("shop"), F.hex("id").alias("address")
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        joined = join_dimensions(facts, {"shop": shops, "customer": customers})
        shuffles = [
            node
            for node in get_physical_plan(joined).split("\n\n")
            if "hashpartitioning" in node
        ]
        assert len(shuffles) == 2 and not any("address" in node for node in shuffles)
        assert_same_rows(
            joined,
            facts.join(shops, "shop")
            .join(customers, "customer")
            .select(joined.columns),
        )


def test_lookup_join_reduces_skew_from_duplicate_rows(spark, customers, as_if_large):
    duplicates = spark.range(200_000, numPartitions=200).selectExpr(
        "if(id % 3 = 0, 7, id % 1000) AS customer"
    )
    joined = lookup_join(duplicates, customers, "customer")
    assert joined.count() == 200_000
    assert largest_partition_fraction(joined) < 0.2


def test_partitioning_is_deterministic_when_shuffle_is_recomputed(
    spark, orders, customers, as_if_large
):
    joined = lookup_join(orders, customers, "customer", "left").withColumn(
        "task", spark_partition_id()
    )
    first_result = joined.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(joined, first_result)


def test_lookup_join_rejects_full_outer_join(orders, customers):
    with pytest.raises(ValueError):
        lookup_join(orders, customers, "customer", "full")
