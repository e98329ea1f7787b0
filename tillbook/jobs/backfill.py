"""Resumable month-by-month backfill of curated partitions.

A completion marker is saved in the `_backfill` subfolder once all of a month's partitions are
written. A month without a marker is rewritten in full, even if it already has data files.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.filesystem import list_child_names, read_json_metadata, write_note
from tillbook.functions.days import DayRange, month_of
from tillbook.operators.curation import curate_days
from tillbook.plans.sales import total_sales, total_transactions
from tillbook.sinks.curated_folder import read_curated_folder, overwrite_day_partitions
from tillbook.workspace import materialize

log = logging.getLogger(__name__)

_RECORD = "_backfill"


def completed_months(spark: SparkSession, curated_path: str) -> dict[DayRange, int]:
    """Map each completed month or partial month to the number of the run that completed it."""
    folder = f"{curated_path}/{_RECORD}"
    markers = (
        read_json_metadata(spark, f"{folder}/{name}")
        for name in list_child_names(spark, folder)
    )
    return {
        DayRange(
            date.fromisoformat(marker["first"]), date.fromisoformat(marker["last"])
        ): marker["run"]
        for marker in markers
        if marker
    }


def _record(spark: SparkSession, curated_path: str, month: DayRange, run: int) -> None:
    marker = {
        "first": month.first.isoformat(),
        "last": month.last.isoformat(),
        "run": run,
    }
    write_note(
        spark, f"{curated_path}/{_RECORD}/{month.first}_{month.last}.json", marker
    )


def backfill(
    transactions: DataFrame, dimension: DataFrame, curated_path: str, days: DayRange
) -> list[DayRange]:
    """Backfill the pending months in `days` and return them.

    The feed is scanned once for all months, since late-arriving rows spread each over many files.
    """
    spark = transactions.sparkSession
    completed = completed_months(spark, curated_path)
    pending = [month for month in days.months() if month not in completed]
    if not pending:
        return pending

    curated = materialize(curate_days(transactions, dimension, *pending), "backfill")
    run = 1 + max(completed.values(), default=0)
    for month in pending:
        overwrite_day_partitions(curated.filter(month.holds()), curated_path, month)
        _record(spark, curated_path, month, run)
        log.info("Run %d completed %s to %s", run, month.first, month.last)
    return pending


def backfill_status(spark: SparkSession, curated_path: str) -> DataFrame:
    """Return monthly curated totals and the run that completed each month (null if none has)."""
    completed_by_run = F.lit(None).cast("int")
    for month, run in sorted(
        completed_months(spark, curated_path).items(), key=lambda item: item[1]
    ):
        completed_by_run = F.when(
            F.col("month") == month.first.replace(day=1), run
        ).otherwise(completed_by_run)
    return (
        read_curated_folder(spark, curated_path)
        .groupBy(month_of("transaction_date").alias("month"))
        .agg(F.count("*").alias("curated_rows"), total_sales(), total_transactions())
        .withColumn("completed_by_run", completed_by_run)
    )
