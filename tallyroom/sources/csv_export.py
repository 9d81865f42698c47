"""CSV exports with an unnamed leading index column, as DataFrame libraries expect."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyroom.operators.cleaning import nan_to_null

# Cap the file size, because quoted line breaks make a file unsplittable for most readers.
ROWS_PER_FILE = 1_000_000

# If unset, charToEscapeQuoteEscaping defaults to NUL, and the reader drops NUL characters next to a quote.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}


def write_indexed_csv(
    df: DataFrame, folder: str, index_col: str, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Write CSV files with headers to a new folder and return a DataFrame that reads them back.

    Rows are sorted by ``index_col`` across files in file name order. Nulls, NaNs and empty strings are written
    as empty fields; all other values round-trip unchanged. Each column uses its entry in ``aliases`` as its
    header, unless that is empty or collides case-insensitively with another header.
    """
    labels = {index_col: ""} | {
        name: (aliases or {}).get(name, name)
        for name in df.columns
        if name != index_col
    }
    label_counts = Counter(label.lower() for label in labels.values())
    header = [
        label if name == index_col or label_counts[label.lower()] == 1 else name
        for name, label in labels.items()
    ]
    indexed_df = nan_to_null(df).select(*labels)
    writer = (
        indexed_df.orderBy(index_col)
        .toDF(*header)
        .write.option("maxRecordsPerFile", ROWS_PER_FILE)
    )
    writer.csv(
        folder,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )
    return read_indexed_csv(df.sparkSession, folder, indexed_df.schema)


def read_indexed_csv(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV export by column position, failing on any value that does not match the schema."""
    return spark.read.csv(
        folder, schema, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
    )
