"""Spark catalog databases and tables. Names and paths are passed to SQL only as bound parameters."""

import json
import logging
import re
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.filesystem import qualify_path, require_safe_to_overwrite
from tillbook.session import overriding
from tillbook.sinks.curated_folder import (
    collect_distinct_days,
    is_in_days,
    partition_path,
    overwrite_day_partitions,
)
from tillbook.workspace import (
    materialize,
    register_cleanup,
    create_scratch_path,
    generate_unique_name,
)

log = logging.getLogger(__name__)


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, at `location` or in the default warehouse directory."""
    statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)"
    if location:
        params = {"name": name, "location": qualify_path(spark, location)}
        spark.sql(f"{statement} LOCATION :location", params)
    else:
        spark.sql(statement, {"name": name})


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty temporary database in the workspace to isolate a run from other tables."""
    name = generate_unique_name("tillbook")
    create_database(spark, name, create_scratch_path(spark, "database"))
    register_cleanup(
        lambda: spark.sql("DROP DATABASE IDENTIFIER(:name) CASCADE", {"name": name})
    )
    return name


def describe_table(spark: SparkSession, table: str) -> dict[str, Any]:
    """Return a table's catalog metadata, including its `type`, `location` and `provider`."""
    result = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:table) AS JSON", {"table": table}
    )
    return json.loads(result.first()[0])


def require_external_within(spark: SparkSession, table: str, path: str) -> None:
    """Raise unless `table` is an external table under `path`, to protect unrelated tables."""
    metadata = describe_table(spark, table)
    location = qualify_path(spark, metadata.get("location", "/")) + "/"
    if metadata["type"] != "EXTERNAL" or not location.startswith(
        qualify_path(spark, path) + "/"
    ):
        raise ValueError(
            f"{table} already exists and is not an external table on {path}"
        )


def append_to_table(df: DataFrame, table: str) -> None:
    """Append rows to a table, matching columns by name. Create the table if it does not exist."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        df.select(*spark.table(table).columns).write.insertInto(table)
    else:
        df.write.format("parquet").saveAsTable(table)


def overwrite_table(df: DataFrame, table: str) -> None:
    """Overwrite all rows of a table, creating it as a managed table if it does not exist.

    An existing table keeps its definition and grants. `df` must not read from the target table.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        with overriding(spark, {"spark.sql.sources.partitionOverwriteMode": "static"}):
            df.select(*spark.table(table).columns).write.insertInto(
                table, overwrite=True
            )
    else:
        df.write.format("parquet").saveAsTable(table)


def point_table_at(spark: SparkSession, table: str, location: str) -> None:
    """Set an unpartitioned table's location in a single catalog update."""
    spark.sql(
        "ALTER TABLE IDENTIFIER(:table) SET LOCATION :location",
        {"table": table, "location": location},
    )
    spark.catalog.refreshTable(table)


def _get_alternating_locations(metadata: dict[str, Any]) -> list[str]:
    """Return the two siblings of a table's original location that rewrites alternate between."""
    base_location = re.sub(r"\.turn_[01]$", "", metadata["location"].rstrip("/"))
    return [f"{base_location}.turn_{slot}" for slot in range(2)]


def _rewrite_days(
    df: DataFrame, table: str, days: set[date | None], paths: list[str]
) -> None:
    spark = df.sparkSession
    in_first_slot = F.col("_metadata.file_path").rlike(r"\.turn_0/[^/]*/[^/]*$")
    first_slot_days = collect_distinct_days(
        spark.table(table).filter(is_in_days(days) & in_first_slot)
    )
    df = materialize(df.filter(is_in_days(days)), "days")
    for path, target_days in zip(paths, (days - first_slot_days, first_slot_days)):
        overwrite_day_partitions(df.filter(is_in_days(target_days)), path, target_days)
        for day in target_days:
            partition = (
                f"PARTITION (transaction_date = {repr(str(day)) if day else 'NULL'})"
            )
            params = {"table": table, "location": partition_path(path, day)}
            for clause in (f"ADD IF NOT EXISTS {partition}", f"{partition} SET"):
                spark.sql(
                    f"ALTER TABLE IDENTIFIER(:table) {clause} LOCATION :location",
                    params,
                )
    spark.catalog.refreshTable(table)


def rewrite_table(df: DataFrame, table: str, changed: DataFrame) -> None:
    """Overwrite a curated Parquet table with rows derived from that same table.

    Rows are written to an inactive sibling location before the catalog is updated, so an
    interrupted run loses no data. Rewrites alternate between two locations, so old copies do not
    accumulate. If the table is partitioned by `transaction_date`, only the days in `changed` are
    rewritten.
    """
    spark = df.sparkSession
    metadata = describe_table(spark, table)
    partition_cols = metadata.get("partition_columns")
    paths = _get_alternating_locations(metadata)
    if metadata.get("provider", "").lower() != "parquet":
        raise ValueError(f"Only a Parquet table can be rewritten, unlike {table}")
    df = df.to(spark.table(table).schema)
    if partition_cols == ["transaction_date"]:
        _rewrite_days(df, table, collect_distinct_days(changed), paths)
    elif partition_cols:
        raise ValueError(
            f"{table} is partitioned by other columns than transaction_date"
        )
    else:
        target_path = (
            paths[1] if metadata["location"].rstrip("/") == paths[0] else paths[0]
        )
        require_safe_to_overwrite(spark, target_path, "part-")
        df.write.mode("overwrite").parquet(target_path)
        point_table_at(spark, table, target_path)
        log.info("%s now lies in %s", table, target_path)
