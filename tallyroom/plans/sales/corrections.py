"""Sales table corrections: upserting corrected lines and removing exact duplicates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, row_number

from tallyroom.functions.csv import STANDARD_CSV, CsvFormat
from tallyroom.operators.joins import lookup_join
from tallyroom.operators.merge import get_latest_per_key, replace_by_key
from tallyroom.plans.sales.loading import DELIVERY, new_files, validate_files
from tallyroom.schemas import ORDER_LINES
from tallyroom.sources.csv_files import FILES_SCHEMA, natural_sort_key
from tallyroom.sources.journal import Journal
from tallyroom.sources.scratch import materialize, materialize_unless_small


def merge_corrections(
    base_lines: DataFrame,
    source: str,
    output: str,
    csv_format: CsvFormat = STANDARD_CSV,
) -> DataFrame:
    """Upsert the latest line per ``row_id`` from the valid files in ``source`` and return the updated table.

    Files are ordered by natural sort of their paths in a directory, and by file id in an archive.
    The first merge starts from ``base_lines``. Later merges start from the latest ``sales`` table in ``output``
    and skip files already processed, so a resent file cannot overwrite a newer correction. Readers see the previous
    version until the merge commits. Incoming lines with a null ``row_id`` are quarantined in ``without_row_id``.
    """
    spark = base_lines.sparkSession
    journal = Journal(spark, output)
    previous_run = journal.latest()
    current_lines = (
        previous_run.read("sales", ORDER_LINES.schema) if previous_run else base_lines
    )
    with journal.new_entry(DELIVERY) as run:
        incoming_lines = materialize(
            validate_files(new_files(journal, source, csv_format), run, csv_format)
        )
        # This unpartitioned window processes only one row per file.
        file_rank = row_number().over(
            Window.orderBy(natural_sort_key(col("path")), "file_id")
        )
        ranked_files = run.read("files", FILES_SCHEMA).select(
            "file_id", file_rank.alias("turn")
        )
        updates = lookup_join(
            incoming_lines.filter(isnotnull("row_id")), ranked_files, "file_id"
        )
        latest_updates = get_latest_per_key(updates, "row_id", "turn", "line_no")
        merged = replace_by_key(
            current_lines, latest_updates.select(*ORDER_LINES.columns), "row_id"
        )
        return run.write_all(
            {"sales": merged, "without_row_id": incoming_lines.filter(isnull("row_id"))}
        )["sales"]


def deduplicate_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write the deduplicated lines to ``sales``, and distinct lines that share a ``row_id`` to ``conflicts``.

    Returns the distinct lines with a ``copies`` count and a ``conflict`` flag. All conflicting versions are kept,
    since there is no way to tell which is correct.
    """
    with Journal(lines.sparkSession, output).new_entry() as run:
        distinct_lines = run.write(
            "sales", lines.groupBy(*lines.columns).agg(count("*").alias("copies"))
        )
        version_counts = (
            distinct_lines.filter(isnotnull("row_id")).groupBy("row_id").count()
        )
        duplicate_ids = materialize_unless_small(
            version_counts.filter(col("count") > 1)
        )
        conflicts = run.write(
            "conflicts", lookup_join(distinct_lines, duplicate_ids, "row_id", "semi")
        )
    conflict_flags = conflicts.select("row_id", lit(True).alias("conflict")).distinct()
    return lookup_join(distinct_lines, conflict_flags, "row_id", "left").fillna(
        {"conflict": False}
    )
