"""Commands that query and report on curated data and stored tables."""

from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from tillbook import schemas
from tillbook.commands.common import resolve_choice, deliver, write_or_show
from tillbook.functions.days import DayRange
from tillbook.jobs import corrections, reporting
from tillbook.jobs.publish import get_published_range, open_published
from tillbook.named_queries import discover_queries
from tillbook.plans import sales
from tillbook.sinks.catalog import overwrite_table
from tillbook.sinks.snapshots import SnapshotTable
from tillbook.sources.statements import build_statement_table
from tillbook.streaming import sessions


def report(
    spark: SparkSession,
    name: str,
    database: str,
    curated_path: str | None = None,
    csv_path: str | None = None,
    since: date | None = None,
) -> None:
    """Run a report on the published table: by-category, top-five, daily, monthly or rows."""
    reports = {
        "by-category": sales.sales_by_category,
        "top-five": sales.top_categories,
        "daily": partial(sales.daily_trend, since=since),
        "monthly": sales.monthly_sales,
        "rows": sales.curated_rows,
    }
    build_report = resolve_choice(reports, name)
    deliver(
        build_report(spark.table(open_published(spark, database, curated_path))),
        csv_path,
    )


def sql(
    spark: SparkSession,
    statement: str,
    database: str,
    curated_path: str | None = None,
    csv_path: str | None = None,
) -> None:
    """Run a SQL statement with the published table's database as the current database."""
    open_published(spark, database, curated_path)
    deliver(reporting.run_statement(spark, statement, database), csv_path)


def analyze(
    spark: SparkSession, curated_path: str, csv_path: str | None = None
) -> None:
    """Compute each category's total and mean of daily averages over the entire curated folder."""
    deliver(reporting.analyze_folder(spark, curated_path), csv_path)


def digest(
    spark: SparkSession,
    database: str,
    table_path: str,
    first_day: date,
    last_day: date,
    curated_path: str | None = None,
) -> None:
    """Write daily sales digests for a range of published dates, overwriting only those dates."""
    table = open_published(spark, database, curated_path)
    date_range = DayRange(first_day, last_day)
    published_range = get_published_range(spark, table)
    if (
        date_range.first < published_range.first
        or date_range.last > published_range.last
    ):
        raise ValueError(
            f"{table} shows only the days from {published_range.first} to {published_range.last}"
        )
    reporting.write_digests(
        spark.table(table), SnapshotTable(spark, table_path), date_range
    )


def dashboard(
    spark: SparkSession, database: str, table: str, curated_path: str | None = None
) -> None:
    """Overwrite a catalog table with sales by month and category, including all subtotals."""
    published_df = spark.table(open_published(spark, database, curated_path))
    overwrite_table(sales.compute_dashboard_totals(published_df), table)


def read_table(
    spark: SparkSession,
    table_path: str,
    kind: str = "totals",
    max_gap_days: int = sessions.MAX_GAP_DAYS,
    output_path: str | None = None,
) -> None:
    """Show a job's output table (totals, transactions or sessions), or export it as plain Parquet."""
    table_factories = {
        "totals": SnapshotTable,
        "transactions": corrections.transaction_table,
        "sessions": partial(sessions.session_table, max_gap_days=max_gap_days),
    }
    write_or_show(
        resolve_choice(table_factories, kind)(spark, table_path).read(), output_path
    )


def read_statement(
    spark: SparkSession,
    statements_path: str,
    statement_id: str,
    csv_path: str | None = None,
) -> None:
    """Output a fetched warehouse statement result as a table with all its declared columns."""
    pages_df = spark.read.schema(schemas.STATEMENT_PAGES).parquet(statements_path)
    deliver(build_statement_table(pages_df, statement_id), csv_path)


def query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> None:
    """Run a named query on a dataset folder, and show its result or write it as Parquet."""
    write_or_show(
        resolve_choice(discover_queries(), name)(spark, data_dir), output_path
    )
