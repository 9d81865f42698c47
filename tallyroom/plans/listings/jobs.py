"""Jobs that import, clean and export listings.

Each CSV file in a directory is parsed using its own header, so column order may vary and extra columns are allowed.
Records in an archive are parsed by position when ``fields`` are declared, and by header otherwise.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, isnull, lit, struct, when

from tallyroom.operators.cleaning import deduplicate_and_sort
from tallyroom.operators.profiling import head_and_tail, count_missing_values, shape
from tallyroom.plans.listings import cleaning
from tallyroom.schemas import LISTING_FIELDS
from tallyroom.session import run_concurrently
from tallyroom.sources.csv_export import read_indexed_csv, write_indexed_csv
from tallyroom.sources.csv_files import is_archive, read_records
from tallyroom.sources.csv_lenient import (
    SEQ_COLUMN,
    infer_types,
    inferred_fields,
    malformed_records,
    read_headers,
    read_rows,
    split_by_header,
    split_records,
)
from tallyroom.sources.journal import Journal, replacing
from tallyroom.sources.scratch import materialize
from tallyroom.spec import Field

# Columns that the cleaning rules compare or fill always use their declared types instead of inferred ones.
_REQUIRED_FIELDS = [
    field
    for field in LISTING_FIELDS
    if field.name in (*cleaning.FILL_VALUES, "rating", "ratings_count")
]


class _Crawl(NamedTuple):
    """A crawl's parsed records (``split``), original headers by column name (``titles``) and ingestion ``reports``."""

    split: DataFrame
    titles: dict[str, str]
    reports: dict[str, DataFrame]

    def types(self) -> DataFrame:
        title = element_at(lit(list(self.titles.values())), col("ordinal"))
        return infer_types(self.split, list(self.titles)).withColumn("title", title)

    def fields(self, declared_fields: Sequence[Field]) -> list[Field]:
        """Return all fields, inferring types for undeclared columns. Every declared column must be present."""
        fields_by_name = {field.name: field for field in declared_fields}
        if missing_cols := [name for name in fields_by_name if name not in self.titles]:
            raise ValueError(
                f"no file has a column {', '.join(missing_cols)}; they have {list(self.titles.values())}"
            )
        if len(fields_by_name) < len(self.titles):
            fields_by_name = {
                field.name: field for field in inferred_fields(self.types())
            } | fields_by_name
        return [fields_by_name[name] for name in self.titles]


def infer_crawl_types(spark: SparkSession, source_path: str) -> DataFrame:
    """Infer a crawl's column names and types from its headers and a full scan of its values."""
    parsed_df, titles, _ = _split_crawl(spark, source_path, None)
    return infer_types(parsed_df, list(titles))


def import_crawl(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    fields: Sequence[Field] | None = LISTING_FIELDS,
) -> DataFrame:
    """Load a crawl's CSV files into the typed ``listings`` table with row numbers, quarantining ``malformed`` records.

    With ``fields=None``, all column types are inferred.
    """
    with Journal(spark, output_dir).new_entry() as run:
        crawl = _read_crawl(spark, source_path, fields)
        listings_df = read_rows(crawl.split, crawl.fields(fields or ())).rows
        return run.write_all({"listings": listings_df, **crawl.reports})["listings"]


def combine_files(spark: SparkSession, source_path: str, output_dir: str) -> DataFrame:
    """Merge files with different headers into ``combined.csv`` and return the exported data.

    Columns missing from a file are null in its rows, and the export keeps the original column names. Also writes
    the ``column_types``, per-file ``lacking_columns`` and ``malformed`` record reports.
    """
    with Journal(spark, output_dir).new_entry() as run:
        crawl = _read_crawl(spark, source_path, None)
        types_df = run.write_all({"column_types": crawl.types(), **crawl.reports})[
            "column_types"
        ]
        combined_df = materialize(
            read_rows(crawl.split, inferred_fields(types_df)).rows
        )
        return write_indexed_csv(
            combined_df, run.path("combined.csv"), SEQ_COLUMN, crawl.titles
        )


def export_listings(
    listings_df: DataFrame, output_dir: str, index_col: str = "row_no"
) -> DataFrame:
    """Export listings in row order as ``listings.csv``, in place of any earlier export, and return what it holds."""
    with replacing(listings_df.sparkSession, output_dir, "listings.csv") as export_dir:
        schema = write_indexed_csv(listings_df, export_dir, index_col).schema
    return read_indexed_csv(
        listings_df.sparkSession, f"{output_dir}/listings.csv", schema
    )


def clean_crawl(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    fields: Sequence[Field] | None = LISTING_FIELDS,
) -> DataFrame:
    """Read and clean a crawl's CSV files, write ``cleaned.csv`` and return the exported data.

    Also writes the malformed records, views of the filled rows, and profiling reports from before and after
    cleaning. With ``fields=None``, only the columns required by the cleaning rules have fixed types.
    """
    with Journal(spark, output_dir).new_entry() as run:
        crawl = _read_crawl(spark, source_path, fields)
        raw_df, filled_df = _build_raw_and_filled(
            crawl.split, crawl.fields(fields or _REQUIRED_FIELDS)
        )

        def export_cleaned() -> DataFrame:
            cleaned_df = cleaning.with_sale_label(
                deduplicate_and_sort(filled_df, SEQ_COLUMN)
            )
            return write_indexed_csv(
                cleaned_df,
                run.path("cleaned.csv"),
                SEQ_COLUMN,
                {**crawl.titles, "sale": "Sale"},
            )

        reports = {
            **crawl.reports,
            "column_types": crawl.types(),
            "head_and_tail": head_and_tail(raw_df, SEQ_COLUMN),
            "missing_cells": _union_before_after(
                count_missing_values(raw_df.drop(SEQ_COLUMN)),
                count_missing_values(filled_df.drop(SEQ_COLUMN)),
            ),
            "top_rated": cleaning.top_rated(filled_df),
            "ratings": cleaning.select_ratings(filled_df, SEQ_COLUMN),
        }
        exported_df, _ = run_concurrently(
            spark, [export_cleaned, lambda: run.write_all(reports)]
        )
        run.write(
            "shape",
            _union_before_after(
                shape(filled_df.drop(SEQ_COLUMN)),
                shape(exported_df.drop(SEQ_COLUMN, "sale")),
            ),
        )
    return exported_df


def _read_crawl(
    spark: SparkSession, source_path: str, fields: Sequence[Field] | None
) -> _Crawl:
    parsed_df, titles, reports = _split_crawl(spark, source_path, fields)
    parsed_df = materialize(parsed_df)
    return _Crawl(
        parsed_df, titles, {"malformed": malformed_records(parsed_df), **reports}
    )


def _split_crawl(
    spark: SparkSession, source_path: str, fields: Sequence[Field] | None
) -> _Crawl:
    """Parse a crawl's records. If it has no files, take the columns from ``fields`` or else ``LISTING_FIELDS``."""
    records = read_records(spark, source_path)
    if (
        not (fields and is_archive(source_path))
        and (headers := read_headers(records)).titles
    ):
        return _Crawl(
            split_by_header(records, headers),
            headers.titles,
            {"lacking_columns": headers.lacking()},
        )
    column_names = [field.name for field in fields or LISTING_FIELDS]
    return _Crawl(
        split_records(records, len(column_names)),
        dict(zip(column_names, column_names)),
        {},
    )


def _build_raw_and_filled(
    parsed_df: DataFrame, fields: Sequence[Field]
) -> tuple[DataFrame, DataFrame]:
    """Return the typed rows before and after filling, both from one table numbered and filled in a single shuffle."""
    fill_cols = [*cleaning.FILL_VALUES, "variations"]
    null_flags = struct(*(isnull(name).alias(name) for name in fill_cols))
    ordered_listings = read_rows(parsed_df, fields).transform(
        lambda df: df.withColumn("_gap", null_flags)
    )
    filled_df = materialize(cleaning.fill_missing_values(ordered_listings))
    raw_df = filled_df.withColumns(
        {name: when(~col(f"_gap.{name}"), col(name)) for name in fill_cols}
    )
    return raw_df.drop("_gap"), filled_df.drop("_gap")


def _union_before_after(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    return before_df.select(lit("before").alias("stage"), "*").union(
        after_df.select(lit("after"), "*")
    )
