"""Commands that build and publish the curated folder."""

from datetime import date

from pyspark.sql import SparkSession

from tillbook import schemas
from tillbook.commands.common import deliver, read_transaction_feed
from tillbook.functions.days import DayRange
from tillbook.jobs import publish as publishing
from tillbook.jobs.curate import curate_raw_folder, curate_with_statement
from tillbook.jobs.dimension import prepare_dimension
from tillbook.jobs.end_to_end import RunSettings, run_all
from tillbook.jobs.validate import inspect_folder
from tillbook.sources.dimension import DEFAULT_SCHEMA


def _resolve_publish_range(
    spark: SparkSession,
    curated_path: str,
    database: str,
    first: date | None,
    last: date | None,
) -> DayRange:
    current_range = publishing.get_range_or_default(spark, curated_path, database)
    return DayRange(first or current_range.first, last or current_range.last)


def run(
    spark: SparkSession,
    raw_path: str,
    loads_path: str,
    dimension_database: str,
    curated_path: str,
    database: str,
    report_path: str,
    dimension_schema: str = DEFAULT_SCHEMA,
    initial_dimension_path: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Load the dimension, curate, validate, publish and report sales by category."""
    settings = RunSettings(
        raw_path=raw_path,
        loads_path=loads_path,
        dimension_database=dimension_database,
        curated_path=curated_path,
        database=database,
        report_path=report_path,
        dimension_schema=dimension_schema,
        initial_dimension_path=initial_dimension_path,
        published_days=_resolve_publish_range(
            spark, curated_path, database, first_day, last_day
        ),
    )
    run_all(spark, settings).show(truncate=False)


def load_dimension(
    spark: SparkSession,
    dimension_database: str,
    dimension_schema: str = DEFAULT_SCHEMA,
    initial_dimension_path: str | None = None,
    loads_path: str | None = None,
) -> None:
    """Create the category dimension table if it does not exist, and upsert rows by id."""
    prepare_dimension(
        spark, dimension_database, dimension_schema, initial_dimension_path, loads_path
    )


def curate(
    spark: SparkSession,
    raw_path: str,
    curated_path: str,
    dimension_database: str,
    dimension_schema: str = DEFAULT_SCHEMA,
) -> None:
    """Overwrite the curated folder with daily category totals from the raw JSON Lines files."""
    curate_raw_folder(
        spark, raw_path, curated_path, dimension_database, dimension_schema
    )


def curate_fetched(
    spark: SparkSession, transactions_path: str, statements_path: str, curated_path: str
) -> None:
    """Overwrite the curated folder, parsing the dimension from fetched statement result pages."""
    pages_df = spark.read.schema(schemas.STATEMENT_PAGES).parquet(statements_path)
    curate_with_statement(
        read_transaction_feed(spark, transactions_path), pages_df, curated_path
    )


def validate(
    spark: SparkSession, curated_path: str, csv_path: str | None = None
) -> None:
    """List the curated folder's files; fail if it is empty or has the wrong schema."""
    inspection = inspect_folder(spark, curated_path)
    if inspection.is_empty:
        raise ValueError(f"{curated_path} holds no curated rows")
    deliver(inspection.files.orderBy("file_path"), csv_path)


def publish(
    spark: SparkSession,
    curated_path: str,
    database: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Register the curated folder as the external table curated_transactions."""
    date_range = _resolve_publish_range(
        spark, curated_path, database, first_day, last_day
    )
    publishing.publish(spark, curated_path, database, date_range)


def move_range(
    spark: SparkSession,
    database: str,
    first_day: date,
    last_day: date,
    curated_path: str | None = None,
) -> None:
    """Persist a new date range for the published table without modifying its data files."""
    table = publishing.open_published(spark, database, curated_path)
    publishing.update_published_range(spark, table, DayRange(first_day, last_day))
