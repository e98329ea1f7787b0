"""Run reports on stored curated data and save the results."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.days import DayRange, month_of
from tillbook.jobs.publish import get_published_range
from tillbook.plans import sales
from tillbook.session import overriding
from tillbook.sinks.csv_files import export_csv
from tillbook.sinks.curated_folder import batched_listing, read_curated_folder
from tillbook.sinks.snapshots import SnapshotTable
from tillbook.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

Report = Callable[[DataFrame], DataFrame]

_ANSI_SQL_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}


def export_report(
    spark: SparkSession, table: str, report: Report, csv_path: str
) -> DataFrame:
    """Run a report on a published table and overwrite `csv_path` with the result.

    Reading the files in name order preserves the report's sort order. The returned DataFrame
    contains the exported rows in no guaranteed order.
    """
    with batched_listing(spark):
        return export_csv(report(spark.table(table)), csv_path)


def run_statement(spark: SparkSession, statement: str, database: str) -> DataFrame:
    """Run SQL against `database` in ANSI mode, treating double-quoted text as identifiers."""
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        with overriding(spark, _ANSI_SQL_CONF):
            return spark.sql(statement)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def summarize_published_months(spark: SparkSession, table: str) -> DataFrame:
    """Return a published table's monthly totals along with its published date range."""
    published_range = get_published_range(spark, table)
    selling_days = F.count_distinct("transaction_date").alias("selling_days")
    return (
        spark.table(table)
        .groupBy(month_of("transaction_date").alias("month"))
        .agg(selling_days, sales.total_sales(), sales.total_transactions())
        .withColumns(
            {
                "range_start": F.lit(published_range.first),
                "range_end": F.lit(published_range.last),
            }
        )
    )


def analyze_folder(spark: SparkSession, curated_path: str) -> DataFrame:
    """Compute category totals and averages over the whole folder, including unpublished dates."""
    averages = sales.compute_category_averages(read_curated_folder(spark, curated_path))
    averages = materialize_with_metrics(
        averages, "averages", curated_rows=F.sum("curated_rows")
    )
    log.info("Curated rows: %d", averages.figures["curated_rows"] or 0)
    return averages.rows.orderBy(*sales.sales_rank_order())


def write_digests(
    published_df: DataFrame, summary_table: SnapshotTable, report_days: DayRange
) -> None:
    """Overwrite the daily summaries for `report_days`, preserving those for all other dates."""
    lookback_df = published_df.filter(report_days.reaching_back(1).holds())
    summary_df = sales.build_daily_summary(lookback_df).filter(
        report_days.holds("report_date")
    )
    if summary_table.exists():
        summary_df = summary_df.unionByName(
            summary_table.read().filter(~report_days.holds("report_date"))
        )
    summary_table.replace(summary_df)
