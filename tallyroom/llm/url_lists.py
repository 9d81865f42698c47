"""Point-in-time matching of crawl captures against the blocklists and allowlists in effect at fetch time.

A list is a change log of dated entries: ``list_name``, ``pattern``, ``action``, ``listed_on`` and ``expires_on``.
A pattern is a host, which also matches its subdomains, with an optional path, which also matches its subpaths.
The action is ``block``, ``allow``, or ``remove`` to delete the pattern from that list.
Entries may use dates or timestamps. A date means the start of that day in the session time zone.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    asc,
    coalesce,
    col,
    collect_set,
    concat_ws,
    desc,
    explode,
    flatten,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    max_by,
    min_by,
    nullif,
    reverse,
    size,
    struct,
    to_date,
    transform,
    when,
)

from tallyroom.llm.columns import join_on_key_expression
from tallyroom.llm.urls import extract_host_labels, extract_host, extract_path_segments
from tallyroom.operators.joins import lookup_join, union_all
from tallyroom.sources.scratch import materialize

# In ascending precedence, to break ties between entries with the same list, pattern and time.
ACTIONS = ("remove", "allow", "block")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each entry's validity interval: ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null if open).

    An entry is valid until it expires or is superseded by a later entry for the same list and pattern. Entries without
    a date, a host or a known action are ignored. Ties on time go to the strictest action, then the latest expiry.
    The bounds are dates if ``listed_on`` and ``expires_on`` are both dates, and timestamps otherwise.
    """
    pattern = col("pattern")
    time_type = _get_common_time_type(entries, "listed_on", "expires_on")
    max_time = lit(date.max).cast(time_type)
    valid_entries = entries.filter(
        col("action").isin(*ACTIONS)
        & isnotnull("listed_on")
        & (extract_host(pattern) != "")
    )
    precedence = struct(
        array_position(lit(list(ACTIONS)), col("action")),
        coalesce(col("expires_on").cast(time_type), max_time).alias("expires_on"),
        "action",
    )
    deduplicated = valid_entries.groupBy(
        "list_name",
        _join_host_and_path(
            extract_host_labels(pattern), extract_path_segments(pattern)
        ).alias("pattern"),
        col("listed_on").cast(time_type).alias("valid_from"),
    ).agg(F.max(precedence).alias("claim"))
    history = _with_nearest_non_null(
        deduplicated, "superseded_on", "valid_from", "valid_from", later=True
    )
    valid_to = nullif(least("claim.expires_on", "superseded_on"), max_time)
    intervals = history.select(
        "list_name", "pattern", "claim.action", "valid_from", valid_to.alias("valid_to")
    )
    return intervals.filter(
        (col("action") != "remove") & _is_valid_at(col("valid_from"))
    )


def join_intervals_as_of(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each distinct ``pattern`` and ``moment`` in ``lookups`` to each list's interval valid at that time.

    Lookups and intervals are unioned into one timeline per list and pattern, with at most two rows per ``moment``,
    and intervals are forward-filled onto lookups. Cost thus scales with the sum of the input sizes, not their product.
    """
    pattern_lists = intervals.select("pattern", "list_name").distinct()
    list_lookups = (
        lookups.select("pattern", "moment").distinct().join(pattern_lists, "pattern")
    )
    interval = struct(*intervals.columns).alias("interval")
    starts = intervals.select(
        "pattern", "list_name", col("valid_from").alias("moment"), interval
    )
    filled = _with_nearest_non_null(
        union_all([starts, list_lookups]), "latest", "interval", "moment"
    ).filter(isnull("interval"))
    return filled.select("moment", "latest.*").filter(_is_valid_at(col("moment")))


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the matching validity interval to each capture (``url``, ``fetched_at``).

    Matching entries valid at fetch time, in the session time zone, are ranked by longest host, then longest path,
    then block before allow, then list name. A capture with no matching entry, no URL or no fetch time is not blocked
    and has a null interval. Each input row produces one output row, so duplicates are preserved and empty input
    gives empty output. URLs may be of any length. Other columns pass through unless an output column of the same
    name overwrites them.
    """
    intervals = materialize(build_validity_intervals(entries))
    url, pattern = col("url"), col("pattern")
    host_depth = size(extract_host_labels(pattern))
    path_depth = size(extract_path_segments(pattern))
    host_depths, path_depths = intervals.agg(
        collect_set(host_depth), collect_set(path_depth)
    ).first()

    # URL parts beyond the deepest pattern cannot affect a match. Truncating them lets many captures share a join key.
    join_key = struct(
        reverse(
            F.slice(reverse(extract_host_labels(url)), 1, max(host_depths, default=0))
        ).alias("labels"),
        F.slice(extract_path_segments(url), 1, max(path_depths, default=0)).alias(
            "segments"
        ),
        # Date-only lists change only at midnight, so for them the fetch time can safely be truncated to a date.
        col("fetched_at")
        .cast(_get_common_time_type(intervals, "valid_from"))
        .alias("moment"),
    )
    distinct_keys = captures.select(join_key.alias("key")).distinct()
    candidate_patterns = _candidate_url_patterns(col("key"), host_depths, path_depths)
    lookups = materialize(
        distinct_keys.select(
            "key", "key.moment", explode(candidate_patterns).alias("pattern")
        )
    )
    lookup_key = struct("pattern", "moment").alias("probe")
    active_intervals = materialize(
        join_intervals_as_of(lookups, intervals).select(lookup_key, *intervals.columns)
    )
    matches = lookup_join(lookups.select("key", lookup_key), active_intervals, "probe")
    precedence = struct(-host_depth, -path_depth, col("action") != "block", "list_name")
    best_matches = matches.groupBy("key").agg(
        min_by(struct(*intervals.columns), precedence).alias("entry")
    )
    joined = join_on_key_expression(
        captures, join_key, materialize(best_matches.select("key", "entry.*"))
    )
    return joined.withColumn("blocked", col("action").eqNullSafe("block"))


def _get_common_time_type(df: DataFrame, *columns: str) -> str:
    """Return the date or timestamp type that represents all of ``columns`` without loss."""
    non_date_types = {dtype for _, dtype in df.select(*columns).dtypes} - {
        "date",
        "void",
    }
    if not non_date_types:
        return "date"
    return "timestamp_ntz" if non_date_types == {"timestamp_ntz"} else "timestamp"


def _with_nearest_non_null(
    df: DataFrame, output_col: str, value_col: str, time_col: str, later: bool = False
) -> DataFrame:
    """Add the previous non-null ``value_col`` (or the next, if ``later``) within each list and pattern.

    A row with a null value can also be filled from a row with the same time. Timestamps are partitioned by day, with
    values carried over between days, so a window partition holds either one day of a pattern or at most two rows
    for each of its days.
    """
    sort_order, last_by = (desc, min_by) if later else (asc, max_by)

    def nearest_non_null(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            sort_order(order_col), isnull(value_col)
        )
        return last(value_col, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    if _get_common_time_type(df, time_col) == "date":
        return df.withColumn(
            output_col, nearest_non_null(time_col, "list_name", "pattern")
        )
    with_day = materialize(df).withColumn(
        "day", struct("list_name", "pattern", to_date(time_col).alias("date"))
    )
    daily_values = with_day.groupBy("day").agg(
        last_by(value_col, when(isnotnull(value_col), col(time_col))).alias(value_col)
    )
    carryover = daily_values.select(
        "day",
        nearest_non_null("day.date", "day.list_name", "day.pattern").alias("carry"),
    )
    return (
        with_day.join(carryover, "day")
        .withColumn(output_col, coalesce(nearest_non_null(time_col, "day"), "carry"))
        .drop("day", "carry")
    )


def _is_valid_at(as_of: Column) -> Column:
    return (col("valid_from") <= as_of) & (
        isnull("valid_to") | (as_of < col("valid_to"))
    )


def _join_host_and_path(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _candidate_url_patterns(
    url_parts: Column, host_depths: list[int], path_depths: list[int]
) -> Column:
    """Return every combination of host suffix and path prefix, limited to the depths used by listed patterns."""
    labels = url_parts["labels"]
    segments = url_parts["segments"]

    def filter_depths(depths: list[int], parts: Column) -> Column:
        return F.filter(
            lit(sorted(depths)).cast("array<int>"), lambda depth: depth <= size(parts)
        )

    def build_patterns(host_depth: Column) -> Column:
        suffix = F.slice(labels, -host_depth, host_depth)
        return transform(
            filter_depths(path_depths, segments),
            lambda n: _join_host_and_path(suffix, F.slice(segments, 1, n)),
        )

    return flatten(transform(filter_depths(host_depths, labels), build_patterns))
