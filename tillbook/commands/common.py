"""Shared helpers for reading command inputs and writing results."""

import csv
import sys
from collections.abc import Mapping
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.filesystem import require_safe_to_overwrite
from tillbook.sinks.csv_files import export_csv, with_plain_decimals
from tillbook.sinks.curated_folder import list_partition_days
from tillbook.sinks.feed_by_day import read_feed_by_day

Choice = TypeVar("Choice")


def resolve_choice(choices: Mapping[str, Choice], name: str) -> Choice:
    """Return the choice for `name`, or raise a ValueError listing the valid names."""
    if name not in choices:
        raise ValueError(f"{name!r} is not one of: {', '.join(sorted(choices))}")
    return choices[name]


def read_transaction_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read typed transactions from Parquet, either unpartitioned or partitioned by date."""
    if list_partition_days(spark, path):
        return read_feed_by_day(spark, path)
    return spark.read.schema(schemas.RAW_TRANSACTIONS).parquet(path)


def deliver(df: DataFrame, csv_path: str | None) -> None:
    """Overwrite `csv_path` with `df`, or print all rows as TSV if no path is given."""
    if csv_path:
        export_csv(df, csv_path)
    else:
        writer = csv.writer(sys.stdout, dialect="excel-tab", lineterminator="\n")
        writer.writerow(df.columns)
        writer.writerows(with_plain_decimals(df).toLocalIterator())


def write_or_show(df: DataFrame, parquet_path: str | None) -> None:
    """Overwrite `parquet_path` with a potentially large result, or preview it if no path is given."""
    if parquet_path:
        require_safe_to_overwrite(df.sparkSession, parquet_path, "part-")
        df.write.mode("overwrite").parquet(parquet_path)
    else:
        df.show(truncate=False)
