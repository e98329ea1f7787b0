"""Scratch space on shared storage, for intermediate results and isolated runs."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillbook.filesystem import resolve_hadoop_path
from tillbook.sizing import MeasuredTable, build_size_aggregates

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_ups", default=None)


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tillbook-", ignore_cleanup_errors=True)


def _get_shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_temp_folder().name


def generate_unique_name(label: str) -> str:
    """Generate a folder or database name that is unique across runs."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


@contextmanager
def working_space() -> Iterator[None]:
    """Clean up the scratch space allocated within this context on exit.

    Lazy DataFrames may still read from that space, so write or collect them before exiting.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register `callback` to run when the enclosing `working_space` exits, if there is one."""
    if stack := _cleanup_stack.get():
        stack.callback(callback)


def get_application_folder(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`, which eases housekeeping."""
    return f"{_get_shared_folder(spark)}/tillbook/{spark.sparkContext.applicationId}"


def create_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the application's folder and register it for cleanup.

    The last path component is generated here, so cleanup can only delete what this run wrote.
    """
    path = f"{get_application_folder(spark)}/{generate_unique_name(label)}"

    def delete_scratch_path() -> None:
        filesystem, hadoop_path = resolve_hadoop_path(spark, path)
        filesystem.delete(hadoop_path, True)

    register_cleanup(delete_scratch_path)
    return path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute `df` once by writing it to Parquet on shared storage and reading it back.

    Unlike caching, this survives executor loss and truncates the lineage of iterative jobs.
    """
    spark = df.sparkSession
    path = create_scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_clean_up(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute`, then immediately clean up the scratch space it used."""
    path = create_scratch_path(spark, label)
    with working_space():
        df = compute()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, label: str, **extra_metrics: Column
) -> MeasuredTable:
    """Materialize `df`, collecting its size and any `extra_metrics` during the write.

    Metrics are observed in the write tasks themselves, where Spark counts a retried task only once.
    """
    observation = Observation()
    aggregates = [
        *build_size_aggregates(df),
        *[expr.alias(name) for name, expr in extra_metrics.items()],
    ]
    materialized = materialize(df.observe(observation, *aggregates), label)
    metrics = dict(observation.get)
    return MeasuredTable(
        materialized, metrics.pop("row_count"), metrics.pop("size_bytes"), metrics
    )
