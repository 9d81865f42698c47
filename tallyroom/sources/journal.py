"""Output folders with atomic commits, so that an interrupted job never exposes partial results.

Each run or micro-batch writes its tables to a new numbered entry, then writes a commit marker::

    catalogue/000001/products/...   catalogue/_FINISHED-000001
    catalogue/000002/products/...   (uncommitted: never read)
    catalogue/000003/products/...   catalogue/_FINISHED-000003

Markers are stored next to the entries, so a single listing gives the state of the entire journal.
Snapshot tables are read from the latest committed entry, and append-only tables from all committed entries.
Nothing is overwritten or deleted, so concurrent reads are safe. A journal supports one writer at a time.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyroom.session import run_concurrently
from tallyroom.sources import files
from tallyroom.sources.scratch import scratch_scope, write_parquet
from tallyroom.sources.tables import empty_dataframe

_COMMIT_MARKER_FORMAT = "_FINISHED-{:06d}"
_ENTRY_NAME_PATTERN = re.compile(r"(\d{6,})(?:-([\w-]+))?")


@dataclass(frozen=True)
class JournalEntry:
    """The tables written by a single run."""

    spark: SparkSession
    folder: str
    number: int
    label: str | None

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table from this entry. Passing a schema reads only its columns and avoids a schema inference job."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame that reads it back."""
        return write_parquet(df, self.path(name))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return DataFrames that read them back."""
        writes = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def has(self, name: str) -> bool:
        """Return whether the entry contains a table or marker with this name."""
        return files.exists(self.spark, self.path(name))

    def mark(self, name: str) -> None:
        """Create a marker file to record that a step has completed."""
        files.create_marker(self.spark, self.path(name))


@dataclass(frozen=True)
class Journal:
    """A folder of numbered entries."""

    spark: SparkSession
    folder: str

    @contextmanager
    def new_entry(self, label: str | None = None) -> Iterator[JournalEntry]:
        """Yield a new entry and commit it unless the block raises. The block's scratch tables are deleted on exit."""
        number = max((entry.number for entry in self._states()), default=0) + 1
        name = f"{number:06d}-{label}" if label else f"{number:06d}"
        if not _ENTRY_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-': {label!r}"
            )
        entry = JournalEntry(self.spark, f"{self.folder}/{name}", number, label)
        files.make_folder(self.spark, entry.folder)
        with scratch_scope(self.spark):
            yield entry
        files.create_marker(
            self.spark, f"{self.folder}/{_COMMIT_MARKER_FORMAT.format(number)}"
        )

    def entries(self) -> list[JournalEntry]:
        """Return the committed entries, oldest first."""
        return [entry for entry, is_committed in self._states().items() if is_committed]

    def latest(self) -> JournalEntry | None:
        """Return the latest committed entry, if any."""
        return next(reversed(self.entries()), None)

    def stopped(self) -> list[JournalEntry]:
        """Return the uncommitted entries, oldest first."""
        return [
            entry for entry, is_committed in self._states().items() if not is_committed
        ]

    def read_latest(self, name: str, schema: str) -> DataFrame:
        """Read the latest version of a snapshot table. The result is empty before the first commit."""
        return read_entries(self.spark, self.entries()[-1:], name, schema)

    def read_all(self, name: str, schema: str) -> DataFrame:
        """Read all committed rows of an append-only table. The result is empty before the first commit."""
        return read_entries(self.spark, self.entries(), name, schema)

    def _states(self) -> dict[JournalEntry, bool]:
        """Map each entry to whether it is committed, oldest first."""
        names = set(files.list_names(self.spark, self.folder))
        matches = sorted(
            filter(None, map(_ENTRY_NAME_PATTERN.fullmatch, names)),
            key=lambda match: int(match[1]),
        )
        entries = (
            JournalEntry(
                self.spark, f"{self.folder}/{match[0]}", int(match[1]), match[2]
            )
            for match in matches
        )
        return {
            entry: _COMMIT_MARKER_FORMAT.format(entry.number) in names
            for entry in entries
        }


def read_entries(
    spark: SparkSession, entries: Sequence[JournalEntry], name: str, schema: str
) -> DataFrame:
    """Read the named table from all of the given entries into one DataFrame."""
    paths = [entry.path(name) for entry in entries]
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_dataframe(spark, schema)
    )


@contextmanager
def replacing(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    """Yield a staging path whose contents replace ``folder/name`` when the block succeeds.

    Readers need no journal and see a single version, even with a recursive read. The previous version is kept under
    ``_versions``, which Spark and Hadoop readers ignore. Raises ``FileExistsError`` if ``name`` already exists
    and was not created by this function.
    """
    target_path = f"{folder}/{name}"
    versions = Journal(spark, f"{folder}/_versions/{name}")
    if files.exists(spark, target_path) and not files.exists(spark, versions.folder):
        raise FileExistsError(f"{target_path} was not written by this job")
    with versions.new_entry() as entry:
        yield entry.path("new")
        if files.exists(spark, target_path):
            files.rename(spark, target_path, entry.path("replaced"))
        files.rename(spark, entry.path("new"), target_path)


def publish_version(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Commit a new table version to its dedicated journal in ``folder`` and return a DataFrame that reads it back."""
    with Journal(df.sparkSession, folder).new_entry() as entry:
        return entry.write(name, df)
