"""The point-of-sale feed partitioned by sale date, so a refresh reads only the days it rebuilds.

The raw feed is in arrival order: late-arriving rows spread a single day across months of files,
and nearly every file contains undated rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.filesystem import require_safe_to_overwrite
from tillbook.functions.days import parse_day
from tillbook.sinks.curated_folder import PARTITION_PREFIX, batched_listing


def write_delivery(delivery: DataFrame, delivery_id: str, path: str) -> None:
    """Write a delivery to one subpartition per day. A rerun overwrites only those subpartitions.

    The rebalance hint produces one file for a small partition and splits a large one across tasks.
    """
    require_safe_to_overwrite(delivery.sparkSession, path, PARTITION_PREFIX)
    partition_cols = {
        "transaction_date": parse_day("date"),
        "delivery": F.lit(delivery_id),
    }
    (
        delivery.withColumns(partition_cols)
        .hint("rebalance", "transaction_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def read_feed_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Read all deliveries, with `transaction_date` as a partition column."""
    with batched_listing(spark):
        return spark.read.schema(schemas.FEED_BY_DAY).parquet(path).drop("delivery")
