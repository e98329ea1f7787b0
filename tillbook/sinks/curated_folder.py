"""The curated folder: Snappy-compressed Parquet, partitioned as `transaction_date=yyyy-MM-dd`."""

from collections.abc import Iterable
from contextlib import AbstractContextManager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.filesystem import list_child_names, require_safe_to_overwrite
from tillbook.session import overriding, get_parallelism

PARTITION_PREFIX = "transaction_date="
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_EPOCH = date(1970, 1, 1)


def partition_path(path: str, day: date | None) -> str:
    """Return the partition path for a day, or the null partition's path if `day` is None."""
    return f"{path}/{PARTITION_PREFIX}{day or _NULL_PARTITION_VALUE}"


def _write(curated: DataFrame, path: str, overwrite_mode: str) -> None:
    # A day has at most one row per dimension row, so one task and file per day cannot cause skew.
    (
        curated.select(*schemas.CURATED_COLUMNS)
        .repartition(get_parallelism(curated.sparkSession), "transaction_date")
        .sortWithinPartitions(*schemas.CURATED_KEY)
        .write.mode("overwrite")
        .options(partitionOverwriteMode=overwrite_mode, compression="snappy")
        .partitionBy("transaction_date")
        .parquet(path)
    )


def overwrite_folder(curated: DataFrame, path: str) -> None:
    """Overwrite the entire folder, deleting partitions that are not in `curated`."""
    require_safe_to_overwrite(curated.sparkSession, path, PARTITION_PREFIX)
    _write(curated, path, "static")


def overwrite_day_partitions(
    curated: DataFrame, path: str, days: Iterable[date | None]
) -> None:
    """Overwrite the partitions for `days` with `curated`, leaving other partitions untouched.

    `curated` must contain only those days and is evaluated twice. An existing partition with no
    new rows is truncated, which a dynamic partition overwrite alone would not do.
    """
    spark = curated.sparkSession
    existing_days = set(days) & list_partition_days(spark, path)
    _write(curated, path, "dynamic")
    stale_days = (
        existing_days - collect_distinct_days(curated) if existing_days else set()
    )
    empty_df = (
        curated.select(*schemas.CURATED_COLUMNS).drop("transaction_date").limit(0)
    )
    for day in stale_days:
        if has_files(spark, path, day):
            empty_df.write.mode("overwrite").parquet(partition_path(path, day))


def collect_distinct_days(df: DataFrame) -> set[date | None]:
    """Collect distinct `transaction_date` values. Their low cardinality is safe for the driver."""
    return {row[0] for row in df.select("transaction_date").distinct().collect()}


def is_in_days(days: set[date | None]) -> Column:
    """Return a predicate that matches `transaction_date` against `days`; None matches null dates."""
    # Compare epoch days, because some dates before 1583 shift when passed to Spark as dates.
    epoch_days = [(day - _EPOCH).days for day in days if day]
    epoch_day = F.unix_date("transaction_date")
    return F.when(epoch_day.isNull(), None in days).otherwise(
        epoch_day.isin(epoch_days)
    )


def parse_partition_day(name: str) -> date | None:
    """Parse the date from a partition name, returning None for the null partition."""
    value = name.removeprefix(PARTITION_PREFIX)
    return None if value == _NULL_PARTITION_VALUE else date.fromisoformat(value)


def list_partition_days(spark: SparkSession, path: str) -> set[date | None]:
    """Return the days that have a partition. A published day's partition may be empty."""
    names = list_child_names(spark, path)
    return {
        parse_partition_day(name) for name in names if name.startswith(PARTITION_PREFIX)
    }


def has_files(spark: SparkSession, path: str, day: date | None) -> bool:
    """Return whether a day's partition contains any files."""
    return bool(list_child_names(spark, partition_path(path, day)))


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily run partition discovery with one task per core instead of one per partition."""
    num_cores = str(spark.sparkContext.defaultParallelism)
    return overriding(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores}
    )


def read_curated_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read all curated rows, deriving `transaction_date` from the partition names."""
    with batched_listing(spark):
        return (
            spark.read.schema(schemas.CURATED)
            .parquet(path)
            .select(*schemas.CURATED_COLUMNS)
        )
