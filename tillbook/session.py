"""Helpers for creating a Spark session and reading or overriding its configuration."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Maximum open output files per task. With more partitions, the task sorts its remaining rows.
_MAX_CONCURRENT_WRITERS = 32


def create_session(app_name: str) -> SparkSession:
    """Return a session for a job. Master, memory and partition counts come from the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use where adaptive query execution cannot choose it.

    Uses the shuffle partition count, since a cluster's core count can change at runtime. A local
    session without that setting uses its core count instead.
    """
    context = spark.sparkContext
    conf_key = "spark.sql.shuffle.partitions"
    if (
        context.master.partition("[")[0] == "local"
        and spark.conf.get(conf_key, None) is None
    ):
        return context.defaultParallelism
    return int(spark.conf.get(conf_key))


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent writers so a task can write a few partitions without sorting."""
    return overriding(
        spark,
        {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_CONCURRENT_WRITERS)},
    )
