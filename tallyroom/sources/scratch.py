"""Intermediate tables, written to shared storage so that they survive executor loss.

They are stored in a per-application folder under ``spark.checkpoint.dir`` and deleted on application exit.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyroom.operators.sizing import is_small_input
from tallyroom.sources import files

_app_temp_folders: dict[str, files.TemporaryFolder] = {}
_scoped_folder: ContextVar[files.TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.startswith("local"):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique path that is cleaned up when the enclosing ``scratch_scope`` or the application exits."""
    parent = get_shared_folder(spark)
    if parent not in _app_temp_folders:
        _app_temp_folders[parent] = files.TemporaryFolder(spark, parent)
    return f"{(_scoped_folder.get() or _app_temp_folders[parent]).path}/{prefix}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. Results must be written before the block ends."""
    folder = files.TemporaryFolder(spark, get_shared_folder(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new Parquet folder and return a DataFrame that reads them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage to compute it once and truncate its lineage.

    Unlike a checkpoint, the Parquet table supports column pruning in later steps and gives the
    planner accurate size statistics.
    """
    return write_parquet(rows, new_scratch_path(rows.sparkSession))


def materialize_unless_small(rows: DataFrame) -> DataFrame:
    """Materialize a reused DataFrame, unless its input is small enough that recomputing is cheaper."""
    return rows if is_small_input(rows) else materialize(rows)
