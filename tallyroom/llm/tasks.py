"""Helpers for running vectorized functions on executors over size-bounded Arrow slices."""

import io
import os
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyroom.llm.columns import expand_struct
from tallyroom.sources import files
from tallyroom.sources.scratch import get_shared_folder

SLICE_BYTES = 1 << 20

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., list],
    schema: str,
    *input_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to ``input_cols`` in an Arrow UDF.

    ``func`` takes one Arrow array per input column and returns a list of output columns. Each call receives about
    ``slice_bytes`` bytes (or array elements) of the first input; oversized values are never split. Only the input
    columns are sent to Python.
    """
    ship_library(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    @arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _slice_batch(batch, slice_bytes):
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(func(*chunk.flatten()), fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    return expand_struct(
        df,
        apply_to_slices(
            struct(*(col.alias(f"_{i}") for i, col in enumerate(input_cols)))
        ),
    )


def _slice_batch(batch: pa.StructArray, slice_bytes: int) -> Iterator[pa.StructArray]:
    length_func = (
        pc.list_value_length
        if pa.types.is_list(batch.type[0].type)
        else pc.binary_length
    )
    sizes = length_func(batch.field(0)).fill_null(0).to_numpy()
    _, starts, counts = np.unique(
        sizes_to_offsets(sizes)[:-1] // slice_bytes,
        return_index=True,
        return_counts=True,
    )
    return (batch.slice(start, count) for start, count in zip(starts, counts))


def sizes_to_offsets(sizes: ArrayLike) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into a single array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on all current and future executors, whether or not they have it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        # If the package is not a directory, it was loaded from a --py-files archive, which executors also receive.
        if sc.applicationId not in _shipped_app_ids and package_dir.is_dir():
            folder = files.TemporaryFolder(spark, get_shared_folder(spark)).path
            zip_path = files.qualify_path(spark, f"{folder}/{Path(folder).name}.zip")
            files.write_bytes(spark, zip_path, _zip_package_sources(package_dir))
            sc.addPyFile(zip_path)
            _shipped_app_ids.add(sc.applicationId)


def _zip_package_sources(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file. ``folder`` defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
