"""Read CSV files as numbered raw records: ``file_id``, ``line_no`` (0 is the header) and ``content``.

A source is either a folder of CSV files or an archive: a Parquet table, named ``*.parquet``, that already has
these three columns. Files are read in splits, so a large file is processed in parallel even if its fields
contain line breaks, which Spark's built-in multiline reader does not support.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    unix_micros,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from tallyroom.functions.csv import (
    ends_quoted_record,
    opens_quoted_field,
    continues_quoted_field,
)
from tallyroom.operators.joins import lookup_join
from tallyroom.operators.ordering import OrderedRows, order_by_ranges
from tallyroom.sources.scratch import materialize
from tallyroom.sources.tables import empty_dataframe

LINE_SCHEMA = "file_id bigint, line_no bigint, content binary"
RECORD_SCHEMA = "file_id bigint, line_no bigint, content string"
FILES_SCHEMA = "file_id bigint, path string"

# Broadcast the line offsets (four numbers per split) up to this many splits. Above it, use a shuffle join.
MAX_BROADCAST_SPLITS = 1_000_000


class Delivery(NamedTuple):
    """The undecoded ``lines`` of new files, their ``paths`` (folder sources only), and the ``skipped`` files."""

    lines: DataFrame
    paths: DataFrame
    skipped: DataFrame | None = None


def is_archive(source: str) -> bool:
    """Return whether a source is a Parquet table of records rather than a folder of CSV files."""
    return source.rstrip("/").endswith(".parquet")


def read_delivery(
    spark: SparkSession,
    source: str,
    seen_df: DataFrame | None = None,
    line_sep: str = "\n",
) -> Delivery:
    """Read files whose ``file_id`` is not in ``seen_df``, and report its rows that match the source as skipped.

    Files in a folder are identified by full path, not by base name or content.
    """
    if is_archive(source):
        lines_df = spark.read.schema(LINE_SCHEMA).parquet(source)
        empty_paths_df = empty_dataframe(spark, FILES_SCHEMA)
        if seen_df is None:
            return Delivery(lines_df, empty_paths_df)
        files_df = lines_df.select("file_id").distinct()
        return Delivery(
            lookup_join(lines_df, seen_df, "file_id", "anti"),
            empty_paths_df,
            seen_df.join(files_df, "file_id", "semi"),
        )
    if seen_df is None:
        return number_lines(scan_lines(spark.read, source, line_sep))

    listing_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
    )
    files_df = listing_df.select(_file_id(), _modification_time())
    skipped_df = seen_df.join(files_df, "file_id", "semi")
    min_new_mtime = (
        files_df.join(seen_df, "file_id", "anti").agg(F.min("modified")).first()[0]
    )
    if min_new_mtime is None:
        return Delivery(
            empty_dataframe(spark, LINE_SCHEMA),
            empty_dataframe(spark, FILES_SCHEMA),
            skipped_df,
        )
    # Filtering on modification time lets the scan prune files that are older than every new file.
    recent_df = scan_lines(spark.read, source, line_sep).filter(
        col("modified") >= min_new_mtime
    )
    return number_lines(recent_df, skip=seen_df)._replace(skipped=skipped_df)


def read_records(spark: SparkSession, source: str) -> DataFrame:
    """Read records from UTF-8 files whose quoted fields may contain line breaks.

    Files in a folder are numbered in natural sort order (``9.csv`` before ``10.csv``), and a record's ``line_no``
    is the line on which it starts. A line whose quote is never properly closed is treated as its own record.
    """
    if is_archive(source):
        return spark.read.schema(RECORD_SCHEMA).parquet(source)
    # This unpartitioned window processes only one row per split.
    path_window = Window.orderBy(_zero_pad_numbers(col("path")), "path")
    lines_df = number_lines(
        scan_lines(spark.read, source), dense_rank().over(path_window)
    ).lines
    return _merge_multiline_records(
        lines_df.withColumn("content", col("content").cast("string"))
    )


def order_by_file_and_line(
    records_df: DataFrame, backwards: bool = False
) -> OrderedRows:
    """Order records by ``file_id`` and ``line_no``, descending if ``backwards`` is set."""
    sort_keys = [
        -col(name) if backwards else col(name) for name in ("file_id", "line_no")
    ]
    return order_by_ranges(records_df, *sort_keys, position=struct(*sort_keys))


def natural_sort_key(path: Column) -> Column:
    """Build a sort key from the numbers in a path, so that ``2025-2-1`` sorts after ``2025-1-15``."""
    numbers = regexp_extract_all(_zero_pad_numbers(path), lit("[0-9]+"), 0)
    return struct(numbers.alias("numbers"), path.alias("path"))


def scan_lines(
    reader: DataFrameReader | DataStreamReader, source: str, line_sep: str = "\n"
) -> DataFrame:
    """Read raw lines in batch or streaming mode, with each line's file metadata and ``split`` offset."""
    return reader.text(source, lineSep=line_sep, recursiveFileLookup=True).select(
        _file_id(),
        _modification_time(),
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
        col("value").cast("binary").alias("content"),
    )


def number_lines(
    scanned_df: DataFrame, id_expr: Column | None = None, skip: DataFrame | None = None
) -> Delivery:
    """Number the lines from ``scan_lines`` within each file, excluding files whose ``file_id`` is in ``skip``.

    Each task assigns sequential IDs as it reads. The IDs are materialized so that task retries or different split
    boundaries cannot change them, and each split is then offset by the line count of the preceding splits.
    ``id_expr`` is an expression over ``path`` that overrides the file IDs.
    """
    indexed_df = materialize(
        scanned_df.withColumn("tick", monotonically_increasing_id())
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = coalesce(F.sum("lines").over(preceding_window), lit(0)) - col("first")
    sizes_df = indexed_df.groupBy("file_id", "path", "split").agg(
        count("*").alias("lines"), F.min("tick").alias("first")
    )
    decoded_df = sizes_df.withColumn(
        "path", url_decode(replace("path", lit("+"), lit("%2B")))
    )
    filtered_df = (
        decoded_df if skip is None else decoded_df.join(skip, "file_id", "anti")
    )
    id_expr = col("file_id") if id_expr is None else id_expr.cast("bigint")
    splits_df = materialize(
        filtered_df.select(
            "file_id", "path", "split", id_expr.alias("id"), offset.alias("shift")
        )
    )

    offsets_df = (
        broadcast(splits_df.drop("path"))
        if splits_df.count() <= MAX_BROADCAST_SPLITS
        else splits_df.drop("path")
    )
    file_id = col("id").alias("file_id")
    line_no = (col("tick") + col("shift")).alias("line_no")
    lines_df = indexed_df.join(offsets_df, ["file_id", "split"]).select(
        file_id, line_no, "content"
    )
    return Delivery(lines_df, splits_df.select(file_id, "path").distinct())


def _file_id() -> Column:
    """Hash the path into a deterministic ID. It is always negative to avoid collisions with archived file IDs."""
    return xxhash64("_metadata.file_path").bitwiseOR(lit(-(2**63))).alias("file_id")


def _modification_time() -> Column:
    return unix_micros("_metadata.file_modification_time").alias("modified")


def _zero_pad_numbers(path: Column) -> Column:
    """Zero-pad each number in the path to 20 digits, so that lexicographic order matches numeric order."""
    return regexp_replace(
        regexp_replace(path, "[0-9]+", "0" * 19 + "$0"), "0*([0-9]{20})", "$1"
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge lines into records. Only multiline records go through the aggregation."""
    join_keys = ["file_id", "line_no"]
    multiline_keys_df = materialize(_find_multiline_record_lines(lines_df))
    merged_content = array_join(
        sort_array(collect_list(struct("line_no", "content")))["content"], "\n"
    )
    grouped_lines = lines_df.join(multiline_keys_df, join_keys).groupBy(
        "file_id", "record"
    )
    merged_df = grouped_lines.agg(
        F.min("line_no").alias("line_no"), merged_content.alias("content")
    ).drop("record")
    records_df = lines_df.join(multiline_keys_df, join_keys, "anti").unionByName(
        merged_df
    )
    content = col("content")
    without_cr = when(content.endswith("\r"), left(content, length(content) - 1))
    return records_df.withColumn("content", without_cr.otherwise(content))


def _find_multiline_record_lines(lines_df: DataFrame) -> DataFrame:
    """Find the lines that belong to multiline records and assign each a per-file ``record`` number.

    A line opens a multiline record only if its quote is properly closed later. Each line either resets the quote
    state regardless of earlier lines, toggles it, or leaves it unchanged. The state after any line is therefore
    the state at the last reset, inverted once for each toggle since.
    """
    opens = col("opens")
    resets_state = (col("line_no") == 0) | (opens == col("stays"))
    toggle = (opens & ~resets_state).cast("int")
    base_state = when(resets_state, opens.cast("int") + col("flips_before"))
    quote_states = (
        order_by_file_and_line(materialize(_compute_quote_transitions(lines_df)))
        .with_total_before("flips_before", toggle)
        .transform(lambda df: df.withColumn("anchor", base_state))
        .filled_forward("anchor")
    )
    ends_in_quotes = (col("anchor") + col("flips_before") + toggle).bitwiseAND(1) == 1
    open_lines_df = materialize(
        quote_states.rows.filter(ends_in_quotes).select("file_id", "line_no")
    )

    # Gaps and islands: line number minus row number is constant for consecutive lines that end inside quotes.
    numbered_df = order_by_file_and_line(open_lines_df).numbered("count").rows
    return numbered_df.selectExpr(
        "file_id",
        "explode(array(line_no, line_no + 1)) AS line_no",
        "line_no - count AS record",
    ).distinct()


def _compute_quote_transitions(lines_df: DataFrame) -> DataFrame:
    """Flag whether each line ``opens`` a record that is closed later, and whether an open record ``stays`` open."""
    content = col("content")
    file_id = col("file_id")
    flags = {
        "opens": opens_quoted_field(content),
        "stays": continues_quoted_field(content),
        "ends": ends_quoted_record(content),
    }
    flags_df = materialize(lines_df.withColumns(flags).drop("content"))
    # The next line that does not continue the quoted field determines whether the record is properly closed.
    terminator = when(~col("stays"), struct(file_id, "ends"))
    lookahead_df = (
        order_by_file_and_line(flags_df, backwards=True)
        .with_last_before("next", terminator)
        .rows
    )
    is_closed = col("next.file_id").eqNullSafe(file_id) & col("next.ends")
    return lookahead_df.select(
        file_id, "line_no", (col("opens") & is_closed).alias("opens"), "stays"
    )
