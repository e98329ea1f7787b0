"""Publish the curated folder as an external catalog table for SQL users.

Each table's published date range is stored in `<curated folder>.published`, so it survives both
the loss of a session-scoped catalog and a full rebuild of the folder.
"""

from datetime import date
from urllib.parse import quote

from pyspark.sql import SparkSession

from tillbook import schemas
from tillbook.filesystem import qualify_path, read_json_metadata, write_note
from tillbook.functions.days import PUBLISHED_DAYS, DayRange
from tillbook.sinks.catalog import (
    create_database,
    describe_table,
    require_external_within,
)
from tillbook.sinks.curated_folder import parse_partition_day

CURATED_TABLE = "curated_transactions"

_CREATE_TABLE_SQL = f"""
    CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({schemas.CURATED})
    USING PARQUET OPTIONS (compression 'snappy')
    PARTITIONED BY (transaction_date) LOCATION :location
"""


def _alter_partitions(
    spark: SparkSession, table: str, action: str, days: set[date]
) -> None:
    if days:
        clauses = [f"PARTITION (transaction_date = '{day}')" for day in sorted(days)]
        partitions = (" " if action == "ADD" else ", ").join(clauses)
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:table) {action} {partitions}", {"table": table}
        )


def _range_metadata_path(spark: SparkSession, curated_path: str, table: str) -> str:
    name = table.lower().replace("`", "").removeprefix("spark_catalog.")
    return f"{qualify_path(spark, curated_path)}.published/{quote(name, safe='')}.json"


def _read_stored_range(
    spark: SparkSession, curated_path: str, table: str
) -> DayRange | None:
    metadata = read_json_metadata(
        spark, _range_metadata_path(spark, curated_path, table)
    )
    return metadata and DayRange(
        date.fromisoformat(metadata["first"]), date.fromisoformat(metadata["last"])
    )


def _require_stored_range(
    spark: SparkSession, curated_path: str, table: str
) -> DayRange:
    if days := _read_stored_range(spark, curated_path, table):
        return days
    raise ValueError(f"{curated_path} has not been published as {table}")


def _sync_partitions(spark: SparkSession, table: str, days: DayRange) -> None:
    partitions = spark.sql(
        "SHOW PARTITIONS IDENTIFIER(:table)", {"table": table}
    ).collect()
    registered_days = {parse_partition_day(name) for (name,) in partitions}
    _alter_partitions(spark, table, "ADD", set(days) - registered_days)
    _alter_partitions(spark, table, "DROP", registered_days - set(days))
    spark.catalog.refreshTable(table)


def _create_external_table(
    spark: SparkSession, curated_path: str, database: str
) -> str:
    table = published_table_name(database)
    create_database(spark, database)
    spark.sql(
        _CREATE_TABLE_SQL,
        {"table": table, "location": qualify_path(spark, curated_path)},
    )
    require_external_within(spark, table, curated_path)
    return table


def _apply_published_range(
    spark: SparkSession, curated_path: str, table: str, days: DayRange
) -> None:
    metadata = {"first": days.first.isoformat(), "last": days.last.isoformat()}
    write_note(spark, _range_metadata_path(spark, curated_path, table), metadata)
    _sync_partitions(spark, table, days)


def published_table_name(database: str) -> str:
    """Return the qualified name of the published table in `database`."""
    return f"{database}.{CURATED_TABLE}"


def get_range_or_default(
    spark: SparkSession, curated_path: str, database: str
) -> DayRange:
    """Return the folder's stored date range, or `PUBLISHED_DAYS` if it was never published."""
    return (
        _read_stored_range(spark, curated_path, published_table_name(database))
        or PUBLISHED_DAYS
    )


def publish(
    spark: SparkSession, curated_path: str, database: str, days: DayRange | None = None
) -> str:
    """Publish the folder's rows within `days` as an external table and return the table name.

    `days` defaults to the result of `get_range_or_default`. Every date in the range is registered
    as a partition, so data written later is visible without republishing. Out-of-range and undated
    rows stay in the folder but are not exposed. Neither publishing nor dropping the table modifies
    any data files.
    """
    table = _create_external_table(spark, curated_path, database)
    _apply_published_range(
        spark,
        curated_path,
        table,
        days or get_range_or_default(spark, curated_path, database),
    )
    return table


def get_published_range(spark: SparkSession, table: str) -> DayRange:
    """Return the stored date range of a published table."""
    return _require_stored_range(spark, describe_table(spark, table)["location"], table)


def update_published_range(spark: SparkSession, table: str, days: DayRange) -> None:
    """Replace a published table's date range for all subsequent readers, in any session."""
    curated_path = describe_table(spark, table)["location"]
    _require_stored_range(spark, curated_path, table)
    _apply_published_range(spark, curated_path, table, days)


def open_published(
    spark: SparkSession, database: str, curated_path: str | None = None
) -> str:
    """Sync the published table's partitions with its stored date range and return the table name.

    Never falls back to the default range. If the table is missing from the catalog, it is
    re-registered from `curated_path`, when given.
    """
    table = published_table_name(database)
    if curated_path and not spark.catalog.tableExists(table):
        _require_stored_range(spark, curated_path, table)
        _create_external_table(spark, curated_path, database)
    _sync_partitions(spark, table, get_published_range(spark, table))
    return table
