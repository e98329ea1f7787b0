"""Commands that ingest deliveries and maintain the curated folder and the warehouse."""

from datetime import date

from pyspark.sql import SparkSession

from tillbook import schemas
from tillbook.commands.common import resolve_choice, deliver, read_transaction_feed
from tillbook.functions.days import DayRange
from tillbook.jobs import archive, corrections, incremental, intake, repair, warehouse
from tillbook.jobs import backfill as backfilling
from tillbook.plans import reconciliation
from tillbook.sinks.curated_folder import read_curated_folder
from tillbook.sinks.feed_by_day import write_delivery
from tillbook.sinks.snapshots import SnapshotTable
from tillbook.sources.dimension import DEFAULT_SCHEMA, read_dimension


def load_warehouse(
    spark: SparkSession, curated_path: str, table: str, mode: str = "upsert"
) -> None:
    """Load the curated folder into a catalog table in append, replace or upsert mode."""
    loaders = {
        "append": warehouse.append_folder,
        "replace": warehouse.replace_with_folder,
        "upsert": warehouse.upsert_folder,
    }
    resolve_choice(loaders, mode)(spark, curated_path, table)


def repair_warehouse(
    spark: SparkSession, table: str, csv_path: str | None = None
) -> None:
    """Deduplicate a warehouse table and list the rows that still conflict."""
    deliver(warehouse.deduplicate_table(spark, table).filter("conflicting"), csv_path)


def reconcile_warehouse(
    spark: SparkSession, curated_path: str, table: str, csv_path: str | None = None
) -> None:
    """List the days and categories in which a warehouse table and the curated folder differ."""
    comparison = reconciliation.compare_totals(
        read_curated_folder(spark, curated_path), spark.table(table)
    )
    deliver(comparison.filter("status <> 'equal'"), csv_path)


def store_delivery(
    spark: SparkSession, delivery_path: str, delivery_id: str, transactions_path: str
) -> None:
    """Add a delivery to a feed partitioned by day, so that refreshes scan far less data."""
    write_delivery(
        read_transaction_feed(spark, delivery_path), delivery_id, transactions_path
    )


def refresh(
    spark: SparkSession,
    transactions_path: str,
    delivery_path: str,
    curated_path: str,
    dimension_database: str,
    dimension_schema: str = DEFAULT_SCHEMA,
) -> None:
    """Rebuild the curated partitions affected by a delivery that is already in the feed."""
    dimension = read_dimension(spark, dimension_database, dimension_schema)
    feed = read_transaction_feed(spark, transactions_path)
    delivery = read_transaction_feed(spark, delivery_path)
    incremental.refresh_days(feed, delivery, dimension, curated_path)


def refresh_categories(
    spark: SparkSession,
    transactions_path: str,
    curated_path: str,
    dimension_database: str,
    dimension_schema: str = DEFAULT_SCHEMA,
) -> None:
    """Rewrite the curated partitions affected by a reload of the category dimension."""
    dimension = read_dimension(spark, dimension_database, dimension_schema)
    incremental.refresh_categories(
        read_transaction_feed(spark, transactions_path), dimension, curated_path
    )


def merge(
    spark: SparkSession,
    delivery_path: str,
    delivery_id: str,
    table_path: str,
    dimension_database: str,
    dimension_schema: str = DEFAULT_SCHEMA,
) -> None:
    """Idempotently merge a delivery's totals into a curated snapshot table."""
    dimension = read_dimension(spark, dimension_database, dimension_schema)
    table = SnapshotTable(spark, table_path)
    incremental.merge_delivery(
        table, delivery_id, read_transaction_feed(spark, delivery_path), dimension
    )


def upsert_transactions(
    spark: SparkSession,
    delivery_path: str,
    delivery_id: str,
    table_path: str,
    unidentified_path: str,
) -> None:
    """Idempotently upsert a delivery into the table of latest transaction versions."""
    table = corrections.transaction_table(spark, table_path)
    delivery = read_transaction_feed(spark, delivery_path)
    corrections.upsert_transactions(table, delivery_id, delivery, unidentified_path)


def backfill(
    spark: SparkSession,
    transactions_path: str,
    curated_path: str,
    first_day: date,
    last_day: date,
    dimension_database: str,
    dimension_schema: str = DEFAULT_SCHEMA,
) -> None:
    """Backfill the curated partitions in a date range by month, skipping completed months."""
    dimension = read_dimension(spark, dimension_database, dimension_schema)
    days = DayRange(first_day, last_day)
    backfilling.backfill(
        read_transaction_feed(spark, transactions_path), dimension, curated_path, days
    )
    backfilling.backfill_status(spark, curated_path).orderBy("month").show(
        truncate=False
    )


def quarantine(
    spark: SparkSession,
    transactions_path: str,
    output_path: str,
    dimension_database: str,
    dimension_schema: str = DEFAULT_SCHEMA,
) -> None:
    """Split the transaction feed into valid rows and quarantined rows with rejection reasons."""
    dimension = read_dimension(spark, dimension_database, dimension_schema)
    intake.quarantine_transactions(
        read_transaction_feed(spark, transactions_path), dimension, output_path
    )


def archive_lines(spark: SparkSession, raw_path: str, lines_path: str) -> None:
    """Archive the raw files as a table of numbered lines for the raw file audits."""
    archive.archive_lines(spark, raw_path, lines_path)


def parse_lines(spark: SparkSession, lines_path: str, output_path: str) -> None:
    """Parse a table of raw lines into typed rows, keeping the text of malformed ones."""
    intake.write_parsed_lines(
        spark.read.schema(schemas.RAW_LINES).parquet(lines_path), output_path
    )


def repair_lines(spark: SparkSession, lines_path: str, output_path: str) -> None:
    """Write repaired raw files, normalizing quoted numbers, date formats and renamed fields."""
    lines = spark.read.schema(schemas.RAW_LINES).parquet(lines_path)
    repair.write_repaired_feed(lines, output_path)
