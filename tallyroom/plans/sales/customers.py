"""Entity resolution that maps customer ids and names to buyers.

Rankings by name merge different people with the same name and split a person whose name has several spellings.
Rankings by id drop lines with a null id and split a person who opened a second account.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallyroom.functions.money import exact_sum, money_sum, sum_totals, total_to_double
from tallyroom.functions.text import name_key
from tallyroom.operators.joins import lookup_join
from tallyroom.operators.ranking import top_k
from tallyroom.sources.scratch import materialize, materialize_unless_small

# Two accounts are merged only if the probability that they match by chance is below this threshold.
MAX_FALSE_MATCH_PROBABILITY = 0.01


def find_shared_names(lines: DataFrame) -> DataFrame:
    """Return the order count and profit per customer id for each name shared by multiple ids."""
    identified_lines = lines.filter(
        isnotnull("customer_name") & isnotnull("customer_id")
    )
    accounts = materialize_unless_small(
        identified_lines.groupBy("customer_name", "customer_id").agg(
            count_distinct("order_id").alias("orders_count"),
            money_sum("profit", lines).alias("total_profit"),
        )
    )
    id_counts = accounts.groupBy("customer_name").agg(count("*").alias("ids_with_name"))
    shared_names = lookup_join(
        accounts, id_counts.filter(col("ids_with_name") > 1), "customer_name"
    )
    return shared_names.select(
        "customer_name", "customer_id", "ids_with_name", "orders_count", "total_profit"
    )


def resolve_buyers(
    lines: DataFrame, max_false_match_probability: float = MAX_FALSE_MATCH_PROBABILITY
) -> DataFrame:
    """Resolve lines to buyers and return the line count and profit per id, spelling, buyer and ``matched_by``.

    ``matched_by`` identifies the match rule:

    - ``id``: all spellings under one customer id belong to the same buyer.
    - ``profile``: the id was merged into a smaller one with the same name, segment and most frequent postal code,
      and so few accounts share that segment and postal code that a false match is unlikely.
    - ``order``: the line has no id, but the other lines of its order have exactly one distinct id.
    - ``name``: the line has no id, but its name matches exactly one buyer.
    - ``unresolved``: the line has no id and no unambiguous match, so its buyer is left null.

    ``buyer_id`` is the buyer's smallest customer id and ``buyer_name`` is that id's most frequent spelling.
    Profit is not rounded, so that the rows can be aggregated further.
    """
    anonymous_order_id = when(isnull("customer_id"), col("order_id")).alias("order_id")
    visits = lines.groupBy(
        "customer_id", "customer_name", "segment", "postal_code", anonymous_order_id
    )
    visits = materialize(
        visits.agg(
            count("*").alias("line_count"), exact_sum("profit", lines).alias("profit")
        )
    )
    identified_visits = visits.filter(isnotnull("customer_id"))
    buyers = materialize(
        _merge_accounts(_build_accounts(identified_visits), max_false_match_probability)
    )

    match_rule = when(col("customer_id") == col("buyer_id"), "id").otherwise("profile")
    identified_matches = lookup_join(
        identified_visits, buyers.drop("name_key"), "customer_id"
    ).withColumn("matched_by", match_rule)
    anonymous_matches = _match_anonymous_visits(
        visits.filter(isnull("customer_id")), lines, buyers
    )
    all_matches = identified_matches.unionByName(
        anonymous_matches.select(*identified_matches.columns)
    )
    return all_matches.groupBy(
        "customer_id", "customer_name", "buyer_id", "buyer_name", "matched_by"
    ).agg(
        F.sum("line_count").alias("line_count"),
        total_to_double(sum_totals("profit")).alias("profit"),
    )


def top_buyers(resolved_buyers: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` buyers from ``resolve_buyers`` by profit, with their distinct id and spelling counts."""
    grouped = resolved_buyers.filter(isnotnull("buyer_id")).groupBy(
        "buyer_id", "buyer_name"
    )
    totals = grouped.agg(
        count_distinct("customer_id").alias("id_count"),
        count_distinct("customer_name").alias("spelling_count"),
        money_sum("profit").alias("total_profit"),
    )
    return top_k(totals, "total_profit", "buyer_id", k)


def _build_accounts(visits: DataFrame) -> DataFrame:
    """Return each customer id with its most frequent name, segment and postal code, weighted by line count."""
    attributes = ["customer_name", "segment", "postal_code"]
    cast_visits = visits.withColumn("postal_code", col("postal_code").cast("string"))
    unpivoted = cast_visits.unpivot(
        ["customer_id", "line_count"], attributes, "trait", "value"
    )
    value_counts = unpivoted.groupBy("customer_id", "trait", "value").agg(
        F.sum("line_count").alias("count")
    )

    def get_mode(attribute: str) -> Column:
        is_candidate = (col("trait") == attribute) & isnotnull("value")
        return F.min(when(is_candidate, struct(-col("count"), "value")))["value"].alias(
            attribute
        )

    accounts = value_counts.groupBy("customer_id").agg(*map(get_mode, attributes))
    return materialize(accounts.withColumn("name_key", name_key(col("customer_name"))))


def _merge_accounts(
    accounts: DataFrame, max_false_match_probability: float
) -> DataFrame:
    """Map each account to its buyer, grouping by profile to avoid pairwise comparisons."""
    account_count = accounts.count()
    keyed_accounts = accounts.withColumn(
        "home", concat("postal_code", lit(" "), "segment")
    )
    keyed_accounts = keyed_accounts.withColumn(
        "profile", concat("name_key", lit(" "), "home")
    )
    canonical_account = F.min(
        struct(col("customer_id").alias("id"), col("customer_name").alias("name"))
    )
    profiles = keyed_accounts.dropna(subset="profile").groupBy(
        "profile", "name_key", "home"
    )
    candidates = profiles.agg(
        canonical_account.alias("first"), count("*").alias("alike")
    ).filter(col("alike") > 1)

    candidates = lookup_join(
        candidates,
        keyed_accounts.groupBy("name_key").agg(count("*").alias("same_name")),
        "name_key",
    )
    candidates = lookup_join(
        candidates,
        keyed_accounts.groupBy("home").agg(count("*").alias("same_home")),
        "home",
    )
    # Estimate the chance of sharing a postal code and segment from the other accounts, as the candidates would bias it.
    other_home_count = col("same_home") - col("alike")
    other_account_count = greatest(account_count - col("alike"), lit(1))
    false_match_probability = (col("same_name") - 1) * (
        other_home_count / other_account_count
    )
    merged_profiles = candidates.filter(
        false_match_probability < max_false_match_probability
    ).select("profile", "first")
    return lookup_join(keyed_accounts, merged_profiles, "profile", "left").select(
        "customer_id",
        "name_key",
        coalesce("first.id", "customer_id").alias("buyer_id"),
        coalesce("first.name", "customer_name").alias("buyer_name"),
    )


def _match_anonymous_visits(
    anonymous_visits: DataFrame, lines: DataFrame, buyers: DataFrame
) -> DataFrame:
    """Match visits without a customer id to buyers by order id, falling back to name."""
    order_ids = anonymous_visits.select("order_id").distinct()
    order_customers = lookup_join(
        lines.select("order_id", "customer_id"), order_ids, "order_id", "semi"
    )
    order_lookup = _find_unambiguous_values(
        order_customers, "order_id", "customer_id"
    ).withColumnRenamed("sole", "by_order")
    name_lookup = _find_unambiguous_values(
        buyers, "name_key", "buyer_id"
    ).withColumnRenamed("sole", "by_name")
    keyed_visits = anonymous_visits.withColumn(
        "name_key", name_key(col("customer_name"))
    )
    joined = lookup_join(
        lookup_join(keyed_visits, order_lookup, "order_id", "left"),
        name_lookup,
        "name_key",
        "left",
    )
    match_rule = (
        when(isnotnull("by_order"), "order")
        .when(isnotnull("by_name"), "name")
        .otherwise("unresolved")
    )
    matches = joined.withColumns(
        {"account": coalesce("by_order", "by_name"), "matched_by": match_rule}
    )
    buyer_lookup = buyers.select(
        col("customer_id").alias("account"), "buyer_id", "buyer_name"
    )
    return lookup_join(matches, buyer_lookup, "account", "left")


def _find_unambiguous_values(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the keys that have exactly one distinct non-null value, with that value as ``sole``."""
    bounds = (
        df.dropna(subset=key_col)
        .groupBy(key_col)
        .agg(F.min(value_col).alias("sole"), F.max(value_col).alias("largest"))
    )
    return bounds.filter(col("sole") == col("largest")).drop("largest")
