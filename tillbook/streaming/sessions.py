"""Sessionize each customer's incoming purchases.

A row that arrives months late can still bridge two sessions, so sessions are never final and no
watermark applies. Sessions are mergeable, however, so each micro-batch only adds its own to a
keyed table. A customer has at most one session per day, which bounds the number of rows per key.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.money import sum_money
from tillbook.operators.typed_rows import parse_transactions
from tillbook.sinks.keyed_table import KeyedTable
from tillbook.streaming.runner import StreamRun

MAX_GAP_DAYS = 7


def _build_daily_sessions(transactions: DataFrame) -> DataFrame:
    day = F.col("transaction_date")
    return (
        parse_transactions(transactions, "customer_id", "transaction_date")
        .groupBy("customer_id", day.alias("first_day"))
        .agg(F.count("*").alias("row_count"), sum_money().alias("total_amount"))
        .withColumn("last_day", F.col("first_day"))
    )


def _merge_sessions(spells: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge each customer's sessions that overlap or are at most `max_gap_days` apart."""
    customer_window = Window.partitionBy("customer_id").orderBy("first_day")
    previous_end = F.max("last_day").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.datediff("first_day", previous_end) > max_gap_days
    return (
        spells.withColumn("after_silence", is_new_session)
        .withColumn("session", F.count_if("after_silence").over(customer_window))
        .groupBy("customer_id", "session")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("row_count").alias("row_count"),
            F.sum("total_amount").alias("total_amount"),
        )
        .drop("session")
    )


def session_table(
    spark: SparkSession, path: str, max_gap_days: int = MAX_GAP_DAYS
) -> KeyedTable:
    """Return the table at `path` that stores all sessions, even open ones, with exact totals."""
    return KeyedTable(
        spark, path, "customer_id", partial(_merge_sessions, max_gap_days=max_gap_days)
    )


def start_sessions(
    transactions: DataFrame, table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Start a query that updates a `session_table` as transactions arrive."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(_build_daily_sessions(batch_df), f"batch {batch_id}")

    return run.for_each_batch(transactions, "append", process_batch, adds_to=table.path)
