"""Batch jobs exposed as named queries over a dataset folder.

Each query runs its job end to end in its own scratch space, leaving existing data untouched, and
returns the job's output.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.days import PUBLISHED_DAYS, DayRange, landed_before
from tillbook.jobs import corrections, intake, repair, reporting, warehouse
from tillbook.jobs.curate import curate_raw_folder, curate_with_statement
from tillbook.jobs.dimension import create_dimension, reload_dimension
from tillbook.jobs.end_to_end import RunSettings, run_all
from tillbook.jobs.publish import (
    CURATED_TABLE,
    update_published_range,
    open_published,
    publish,
)
from tillbook.jobs.validate import inspect_folder
from tillbook.operators.category_loads import get_latest_valid_loads
from tillbook.operators.curation import select_category_names, curate
from tillbook.operators.merge import upsert_by_key
from tillbook.plans import dimension_history, sales, sketches
from tillbook.schemas import RECORD_FIELDS
from tillbook.sinks.catalog import overwrite_table, create_scratch_database
from tillbook.sinks.category_record import write_category_snapshot
from tillbook.sinks.curated_folder import (
    is_in_days,
    read_curated_folder,
    overwrite_folder,
)
from tillbook.sinks.feed_by_day import write_delivery, read_feed_by_day
from tillbook.sinks.snapshots import create_scratch_table
from tillbook.sources.dataset import Dataset
from tillbook.sources.dimension import DEFAULT_SCHEMA, get_snapshot_table
from tillbook.sources.replay import restore_raw_folder
from tillbook.workspace import create_scratch_path

# Incremental jobs treat rows that landed on or after this date as the new delivery.
NEW_DELIVERY_FROM = date(2025, 1, 1)
NEXT_PUBLISHED_DAYS = DayRange(date(2024, 7, 1), date(2025, 6, 30))


def _new_curated_path(spark: SparkSession) -> str:
    """Return a nested scratch path, since publishing writes range metadata to a sibling folder."""
    return f"{create_scratch_path(spark, 'site')}/curated"


def _build_curated_folder(dataset: Dataset) -> str:
    path = _new_curated_path(dataset.spark)
    overwrite_folder(dataset.curated, path)
    return path


def _build_published_table(dataset: Dataset) -> str:
    return publish(
        dataset.spark,
        _build_curated_folder(dataset),
        create_scratch_database(dataset.spark),
    )


def _run_report_export(dataset: Dataset, report: reporting.Report) -> DataFrame:
    csv_path = create_scratch_path(dataset.spark, "report")
    return reporting.export_report(
        dataset.spark, _build_published_table(dataset), report, csv_path
    )


def _create_scratch_table(rows: DataFrame, name: str) -> str:
    table = f"{create_scratch_database(rows.sparkSession)}.{name}"
    overwrite_table(rows, table)
    return table


def _split_deliveries(dataset: Dataset, new_from: date) -> dict[str, DataFrame]:
    return {
        "earlier": dataset.transactions.filter(landed_before(new_from)),
        "new": dataset.transactions.filter(~landed_before(new_from)),
    }


def curate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the raw JSON Lines files into a date-partitioned folder of daily category totals."""
    dataset = Dataset(spark, data_dir)
    database = create_scratch_path(spark, "warehouse")
    curated_path = create_scratch_path(spark, "curated")
    get_snapshot_table(spark, database, DEFAULT_SCHEMA).replace(dataset.dimension)
    curate_raw_folder(spark, restore_raw_folder(dataset.lines), curated_path, database)
    return read_curated_folder(spark, curated_path)


def curate_with_fetched_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the transaction feed using the dimension last fetched from the warehouse."""
    dataset = Dataset(spark, data_dir)
    curated_path = create_scratch_path(spark, "curated")
    curate_with_statement(dataset.transactions, dataset.statement_pages, curated_path)
    return read_curated_folder(spark, curated_path)


def load_category_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the category dimension and reload it by ID from the submitted loads."""
    dataset = Dataset(spark, data_dir)
    database = create_scratch_path(spark, "warehouse")
    schema = create_scratch_database(spark)
    create_dimension(spark, database, schema, initial_rows=dataset.dimension)
    return reload_dimension(dataset.category_loads, database, schema)


def publish_curated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the curated folder as an external table and read it through the catalog."""
    table = _build_published_table(Dataset(spark, data_dir))
    return sales.curated_rows(spark.table(table))


def move_published_range(
    spark: SparkSession,
    data_dir: str,
    earlier_days: DayRange = PUBLISHED_DAYS,
    later_days: DayRange = NEXT_PUBLISHED_DAYS,
    new_from: date = NEW_DELIVERY_FROM,
) -> DataFrame:
    """Update the published date range, rebuild the folder, and summarize the table by month."""
    dataset = Dataset(spark, data_dir)
    path = _new_curated_path(spark)
    database = create_scratch_database(spark)
    overwrite_folder(
        curate(_split_deliveries(dataset, new_from)["earlier"], dataset.dimension), path
    )
    update_published_range(
        spark, publish(spark, path, database, earlier_days), later_days
    )
    overwrite_folder(dataset.curated, path)
    return reporting.summarize_published_months(spark, open_published(spark, database))


def validate_curated_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the curated schema and return row counts, totals and file stats per partition."""
    return inspect_folder(
        spark, _build_curated_folder(Dataset(spark, data_dir))
    ).partitions()


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dimension, curate, validate, publish and report sales by category."""
    dataset = Dataset(spark, data_dir)
    settings = RunSettings(
        raw_path=restore_raw_folder(dataset.lines),
        loads_path=dataset.path_of("category_loads"),
        initial_dimension_path=dataset.path_of("dim_category"),
        dimension_database=create_scratch_path(spark, "warehouse"),
        dimension_schema=create_scratch_database(spark),
        curated_path=_new_curated_path(spark),
        database=create_scratch_database(spark),
        report_path=create_scratch_path(spark, "report"),
    )
    return run_all(spark, settings)


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the published table's sales and transactions per category as CSV."""
    return _run_report_export(
        Dataset(spark, data_dir), sales.sales_by_category
    ).orderBy(*sales.sales_rank_order())


def daily_sales_trend(
    spark: SparkSession, data_dir: str, since: date = PUBLISHED_DAYS.first
) -> DataFrame:
    """Export the published table's sales and transactions per day as CSV."""
    report = partial(sales.daily_trend, since=since)
    return _run_report_export(Dataset(spark, data_dir), report).orderBy(
        "transaction_date"
    )


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the published table's sales per month and category as CSV."""
    exported_df = _run_report_export(Dataset(spark, data_dir), sales.monthly_sales)
    return exported_df.orderBy("month", *sales.sales_rank_order("monthly_sales"))


def export_curated_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the whole published table as CSV and read it back."""
    return _run_report_export(Dataset(spark, data_dir), sales.curated_rows)


def analyze_curated_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the curated folder by path and compute each category's total and mean daily average."""
    return reporting.analyze_folder(
        spark, _build_curated_folder(Dataset(spark, data_dir))
    )


def scheduled_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily sales summary for every published date."""
    summary_table = create_scratch_table(spark, "digests")
    reporting.write_digests(
        Dataset(spark, data_dir).published, summary_table, PUBLISHED_DAYS
    )
    return summary_table.read()


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales by month and category, with all subtotals, to a dashboard table."""
    extract_df = sales.compute_dashboard_totals(Dataset(spark, data_dir).published)
    return spark.table(_create_scratch_table(extract_df, "dashboard_extract"))


def category_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of every reloaded category, with validity periods."""
    history_df = dimension_history.build_version_history(
        Dataset(spark, data_dir).category_loads
    )
    return spark.table(_create_scratch_table(history_df, "category_name_history"))


def approx_customer_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily customer sketches and roll them up to estimate distinct customers per period."""
    sketch_table = create_scratch_table(spark, "customer_sketches")
    sketches.store_customer_sketches(
        Dataset(spark, data_dir).transactions, sketch_table
    )
    return sketches.estimate_customer_reach(sketch_table.read())


def append_curated_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the curated folder into a copy of the warehouse table."""
    dataset = Dataset(spark, data_dir)
    table = _create_scratch_table(dataset.warehouse_totals, CURATED_TABLE)
    warehouse.append_folder(spark, _build_curated_folder(dataset), table)
    return spark.table(table)


def replace_warehouse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a managed copy of the warehouse table with the curated folder."""
    dataset = Dataset(spark, data_dir)
    table = _create_scratch_table(dataset.warehouse_totals, CURATED_TABLE)
    warehouse.replace_with_folder(spark, _build_curated_folder(dataset), table)
    return spark.table(table)


def upsert_curated_into_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the curated rows into a copy of the warehouse table, keyed by date and category."""
    dataset = Dataset(spark, data_dir)
    return warehouse.upsert_totals(
        dataset.curated, _create_scratch_table(dataset.warehouse_totals, CURATED_TABLE)
    )


def repair_double_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a copy of the warehouse table and flag conflicting rows."""
    table = _create_scratch_table(
        Dataset(spark, data_dir).warehouse_totals, CURATED_TABLE
    )
    return warehouse.deduplicate_table(spark, table)


def partition_feed_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the feed by transaction date so a refresh reads only the dates it rebuilds."""
    path = create_scratch_path(spark, "feed")
    write_delivery(Dataset(spark, data_dir).transactions, "history", path)
    return read_feed_by_day(spark, path)


def upsert_corrected_transactions(
    spark: SparkSession, data_dir: str, new_from: date = NEW_DELIVERY_FROM
) -> DataFrame:
    """Write the latest version of each earlier transaction, then upsert the new delivery."""
    table = corrections.transaction_table(spark, create_scratch_path(spark, "latest"))
    unidentified_path = create_scratch_path(spark, "unidentified")
    for delivery_id, delivery_df in _split_deliveries(
        Dataset(spark, data_dir), new_from
    ).items():
        corrections.upsert_transactions(
            table, delivery_id, delivery_df, unidentified_path
        )
    return table.read()


def parse_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw lines into typed rows, storing malformed records separately with their raw text."""
    split = intake.write_parsed_lines(
        Dataset(spark, data_dir).lines, create_scratch_path(spark, "parsed")
    )
    return split.sound.unionByName(split.faulty).drop("line_text")


def repair_drifted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the raw lines with schema drift repaired and return the repaired records."""
    return repair.write_repaired_feed(
        Dataset(spark, data_dir).lines, create_scratch_path(spark, "mended")
    )


def quarantine_bad_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the transaction feed into valid and quarantined rows, and return the latter."""
    dataset = Dataset(spark, data_dir)
    split = intake.quarantine_transactions(
        dataset.transactions, dataset.dimension, create_scratch_path(spark, "checked")
    )
    return split.faulty.select(*RECORD_FIELDS, "source_file", "reasons")
