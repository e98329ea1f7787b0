"""Helpers for running NumPy code over a Spark task's rows in size-bounded slices."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.filesystem import write_small_file
from tillbook.workspace import get_application_folder

Result = TypeVar("Result")

# Arrays derived from a slice of this size fit in the CPU cache.
SLICE_BYTES = 1 << 20

_ROW_BYTES = 512
_PACKAGE = Path(__file__).parents[1]
_ARCHIVE = "tillbook-modules.zip"


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was submitted as an archive."""
    sc = spark.sparkContext
    if not _PACKAGE.is_dir() or any(path.endswith(_ARCHIVE) for path in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    path = f"{get_application_folder(spark)}/{_ARCHIVE}"
    write_small_file(spark, path, buffer.getvalue())
    sc.addPyFile(path)


def slice_texts(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split `texts` into row slices of at most `slice_bytes`, not counting each one's last text."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    ]


def release_memory_after(results: Iterable[Result]) -> Iterator[Result]:
    """Yield a task's results, then release unused memory to the operating system.

    Python workers outlive their tasks, and idle ones would otherwise stay at peak memory usage.
    While the task runs, Arrow shares NumPy's allocator so each can reuse memory freed by the other.
    """
    original_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield from results
    finally:
        system_pool.release_unused()
        pa.set_memory_pool(original_pool)


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `transform` with `mapInArrow`, making this package available on the executors."""
    distribute_package(df.sparkSession)
    return df.mapInArrow(
        lambda batches: release_memory_after(transform(batches)), schema
    )


def map_texts(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `transform` to size-bounded slices of a DataFrame with a `text` column."""

    def transform_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts(batch["text"], slice_bytes):
                yield from transform(batch[row_slice])

    return map_batches(df, transform_slices, schema)


def text_column(
    spark: SparkSession,
    transform: Callable[..., pa.Array],
    result_type: str,
    text_col: Column,
    *extra_cols: Column,
) -> Column:
    """Apply `transform` as an Arrow UDF to size-bounded slices of `text_col` and `extra_cols`."""
    distribute_package(spark)

    def transform_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slices = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_texts(batch.field(0))
        )
        return release_memory_after(transform(*args.flatten()) for args in slices)

    # Mark the UDF as nondeterministic so a downstream filter does not evaluate it a second time.
    udf = F.arrow_udf(transform_slices, result_type).asNondeterministic()
    return udf(F.struct(text_col.cast("string"), *extra_cols))
