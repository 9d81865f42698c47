"""The category report, updated incrementally from deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from tallyroom.functions.csv import STANDARD_CSV, CsvFormat
from tallyroom.functions.money import (
    TOTAL_SCHEMA,
    exact_sum,
    sum_totals,
    round_total_to_cents,
)
from tallyroom.plans.sales.loading import DELIVERY, new_files, validate_files
from tallyroom.sources.journal import Journal

_SUMMARY_SCHEMA = (
    f"category string, line_count bigint, sales {TOTAL_SCHEMA}, profit {TOTAL_SCHEMA}, "
    "raw_sales double, priced_lines bigint, highest_sale double, lowest_sale double"
)


class CategoryTotals:
    """A persisted per-category summary, updated incrementally without rereading earlier lines.

    It stores only mergeable aggregates; rounding and averaging happen at report time. A summary and its list of
    input files are committed in one journal entry, so an interruption or rerun never counts a file twice.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._journal = Journal(spark, path)

    def start_from(self, lines_df: DataFrame) -> None:
        """Initialise the summary from existing lines. Do nothing if it already exists."""
        if self._journal.latest() is None:
            with self._journal.new_entry() as run:
                run.write("summary", _summarise(lines_df))

    def add_delivery(
        self, source_path: str, csv_format: CsvFormat = STANDARD_CSV
    ) -> bool:
        """Merge a delivery's valid, unprocessed files into the summary. Return False if it has no new files."""
        previous_summary_df = self._summary()
        with self._journal.new_entry(DELIVERY) as run:
            lines_df = validate_files(
                new_files(self._journal, source_path, csv_format), run, csv_format
            )
            run.write(
                "summary",
                _merge_summaries(previous_summary_df.unionByName(_summarise(lines_df))),
            )
        return not run.read("files", "file_id bigint").isEmpty()

    def report(self) -> DataFrame:
        """Return the cumulative line count, revenue, profit and average, maximum and minimum sales per category."""
        return self._summary().select(
            "category",
            "line_count",
            round_total_to_cents(col("sales")).alias("revenue"),
            round_total_to_cents(col("profit")).alias("total_profit"),
            try_divide("raw_sales", "priced_lines").alias("avg_sales"),
            "highest_sale",
            "lowest_sale",
        )

    def _summary(self) -> DataFrame:
        return self._journal.read_latest("summary", _SUMMARY_SCHEMA)


def _summarise(lines_df: DataFrame) -> DataFrame:
    return lines_df.groupBy("category").agg(
        count("*").alias("line_count"),
        exact_sum("sales").alias("sales"),
        exact_sum("profit").alias("profit"),
        F.sum("sales").alias("raw_sales"),
        count("sales").alias("priced_lines"),
        F.max("sales").alias("highest_sale"),
        F.min("sales").alias("lowest_sale"),
    )


def _merge_summaries(summaries_df: DataFrame) -> DataFrame:
    return summaries_df.groupBy("category").agg(
        F.sum("line_count").alias("line_count"),
        sum_totals("sales").alias("sales"),
        sum_totals("profit").alias("profit"),
        F.sum("raw_sales").alias("raw_sales"),
        F.sum("priced_lines").alias("priced_lines"),
        F.max("highest_sale").alias("highest_sale"),
        F.min("lowest_sale").alias("lowest_sale"),
    )
