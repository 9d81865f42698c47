"""Clean listings incrementally as crawl data arrives."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, max_by, when
from pyspark.sql.streaming import StreamingQuery

from tallyroom.operators.cleaning import row_fingerprint
from tallyroom.operators.ordering import order_by_ranges
from tallyroom.plans.listings.cleaning import fill_missing_values, deduplicate_and_label
from tallyroom.schemas import LISTINGS
from tallyroom.sources.journal import JournalEntry, Journal
from tallyroom.sources.tables import literal_dataframe
from tallyroom.streaming.runner import read_inbox, write_batches

_CLEANED_SCHEMA = f"{LISTINGS.schema}, sale string"
_PROGRESS_SCHEMA = "last_row_no bigint, variations string"


def start_cleaning_stream(
    spark: SparkSession, inbox: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends cleaned listings, matching a batch run over all data received so far.

    Each delivery must land atomically and have higher ``row_no`` values than earlier ones. Out-of-order data
    fails the stream, because rows that were already published might have been forward-filled incorrectly.
    """
    listings_df = read_inbox(spark, inbox, LISTINGS.schema, whole_arrivals=True)
    return write_batches(
        listings_df, _staging_journal_path(output), partial(_clean_batch, output), every
    )


def read_cleaned_listings(spark: SparkSession, output: str) -> DataFrame:
    """Read the listings that ``start_cleaning_stream`` has committed so far."""
    return Journal(spark, output).read_all("listings", _CLEANED_SCHEMA)


def _staging_journal_path(output: str) -> str:
    """Return the path of the journal that stages cleaned batches before cross-batch deduplication."""
    return f"{output}/_arrivals"


def _clean_batch(output: str, batch: DataFrame, entry: JournalEntry) -> None:
    staging_journal = Journal(entry.spark, _staging_journal_path(output))
    latest_variations = max_by(
        "variations", when(isnotnull("variations"), col("row_no"))
    )
    min_row_no, max_row_no, variations = batch.agg(
        F.min("row_no"), F.max("row_no"), latest_variations
    ).first()
    prev_row_no, prev_variations = staging_journal.read_latest(
        "progress", _PROGRESS_SCHEMA
    ).first() or (None, None)
    if None not in (min_row_no, prev_row_no) and min_row_no <= prev_row_no:
        raise ValueError(f"row {min_row_no} arrived after row {prev_row_no}")

    filled_df = fill_missing_values(order_by_ranges(batch, "row_no")).withColumn(
        "variations", coalesce("variations", lit(prev_variations))
    )
    progress = {
        "last_row_no": prev_row_no if max_row_no is None else max_row_no,
        "variations": prev_variations if variations is None else variations,
    }
    deduped_df = deduplicate_and_label(filled_df, "row_no")
    entry.write_all(
        {
            "listings": deduped_df,
            "progress": literal_dataframe(entry.spark, _PROGRESS_SCHEMA, [progress]),
        }
    )
    _start_deduplication_stream(entry.spark, output).awaitTermination()


def _start_deduplication_stream(spark: SparkSession, output: str) -> StreamingQuery:
    """Start a stream that deduplicates cleaned rows across batches and appends the new ones.

    Filling missing values requires a full batch and must happen first, so deduplication is a second stream that
    each batch runs to completion. It keeps row fingerprints in the state store and never rereads old rows.
    Replayed batches do not produce duplicates.
    """
    cleaned_df = read_inbox(
        spark,
        f"{_staging_journal_path(output)}/*/listings",
        _CLEANED_SCHEMA,
        whole_arrivals=True,
    )
    fingerprint = row_fingerprint(cleaned_df.drop("row_no"))
    deduped_df = (
        cleaned_df.withColumn("fingerprint", fingerprint)
        .dropDuplicates(["fingerprint"])
        .drop("fingerprint")
    )
    return write_batches(
        deduped_df, output, lambda df, entry: entry.write("listings", df)
    )
