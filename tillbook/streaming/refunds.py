"""Match refunds to candidate purchases, regardless of arrival order.

Refunds can arrive arbitrarily late, so purchases can never be evicted, and a stream-stream join
would hold the entire feed in executor state. Instead, each distinct record is written once to a
date-partitioned Parquet ledger on shared storage. Each micro-batch reads only the partitions in its
match window, filters them to its own join keys, and emits only pairs with at least one new record.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.filesystem import require_safe_to_overwrite
from tillbook.functions.money import cents_to_decimal
from tillbook.operators.joins import choose_join_strategy, lookup_join
from tillbook.operators.typed_rows import parse_transactions
from tillbook.sinks.curated_folder import (
    PARTITION_PREFIX,
    batched_listing,
    list_partition_days,
)
from tillbook.sizing import MeasuredTable
from tillbook.streaming.runner import StreamRun
from tillbook.workspace import materialize, materialize_with_metrics, working_space

_MATCH_KEYS = ["customer_id", "category_id", "cents"]


def _build_ledger_entries(transactions: DataFrame) -> DataFrame:
    """Return the distinct purchases and refunds, with the absolute amount in `cents`."""
    key_columns = ["transaction_id", "transaction_date", "customer_id", "category_id"]
    return (
        parse_transactions(transactions, *key_columns)
        .filter(F.col("cents") != 0)
        .select(
            *key_columns,
            F.abs("cents").alias("cents"),
            (F.col("cents") < 0).alias("is_refund"),
        )
        .distinct()
    )


def _read_prior_entries(
    incoming: MeasuredTable, batch_id: int, ledger_path: str, max_days: int
) -> DataFrame:
    """Read the ledger entries from prior batches that may duplicate or match an incoming entry."""
    spark = incoming.rows.sparkSession
    candidate_ordinals = set()
    for day, is_refund in (
        incoming.rows.select("transaction_date", "is_refund").distinct().collect()
    ):
        window_start = day.toordinal() - (max_days if is_refund else 0)
        candidate_ordinals.update(range(window_start, window_start + max_days + 1))
    days = [
        day
        for day in list_partition_days(spark, ledger_path)
        if day.toordinal() in candidate_ordinals
    ]
    if not days:
        return incoming.rows.limit(0)

    schema = incoming.rows.withColumn("batch", F.lit(batch_id)).schema
    with batched_listing(spark):
        reader = spark.read.schema(schema).option("basePath", ledger_path)
        ledger = reader.parquet(
            *(f"{ledger_path}/{PARTITION_PREFIX}{day}" for day in days)
        )
    ledger = ledger.filter(F.col("batch") < batch_id).drop("batch")
    keys_df = incoming.rows.select(*_MATCH_KEYS).distinct()
    return materialize(
        choose_join_strategy(incoming)(ledger, keys_df, _MATCH_KEYS, "left_semi"),
        "earlier",
    )


def _write_ledger_entries(entries: DataFrame, batch_id: int, ledger_path: str) -> None:
    """Write a batch's new entries, overwriting any previous attempt at the same batch."""
    (
        entries.withColumn("batch", F.lit(batch_id))
        .hint("rebalance", "transaction_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("transaction_date", "batch")
        .parquet(ledger_path)
    )


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def _prepare_join_side(
    entries: DataFrame, prefix: str, is_refund: bool, days_back: int
) -> DataFrame:
    """Select one join side, with a row per `month` in its window to reduce per-customer skew."""
    day = F.col("transaction_date")
    return entries.filter(F.col("is_refund") == is_refund).select(
        *_MATCH_KEYS,
        F.col("transaction_id").alias(f"{prefix}_id"),
        day.alias(f"{prefix}_date"),
        F.explode(F.sequence(_month_number(day - days_back), _month_number(day))).alias(
            "month"
        ),
    )


def _match_refunds(
    refund_source: DataFrame, purchase_source: DataFrame, max_days: int
) -> DataFrame:
    refunds = _prepare_join_side(
        refund_source, "refund", is_refund=True, days_back=max_days
    )
    purchases = _prepare_join_side(
        purchase_source, "purchase", is_refund=False, days_back=0
    )
    return (
        lookup_join(purchases, refunds, [*_MATCH_KEYS, "month"])
        .filter(F.datediff("refund_date", "purchase_date").between(0, max_days))
        .select(
            "refund_id",
            "refund_date",
            "purchase_id",
            "purchase_date",
            "customer_id",
            "category_id",
            cents_to_decimal().alias("amount"),
        )
    )


def start_refund_matching(
    transactions: DataFrame, matches_path: str, run: StreamRun, max_days: int = 30
) -> StreamingQuery:
    """Append each match exactly once to `matches_path`, in a `batch=<batch_id>` partition.

    A refund matches every purchase with the same customer, category and absolute amount made up to
    `max_days` earlier. The ledger is stored in the checkpoint directory.
    """
    ledger_path = f"{run.checkpoint_path}/ledger"
    require_safe_to_overwrite(transactions.sparkSession, matches_path, "batch=")
    require_safe_to_overwrite(transactions.sparkSession, ledger_path, PARTITION_PREFIX)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with working_space():
            incoming = materialize_with_metrics(
                _build_ledger_entries(batch_df), "arrived"
            )
            prior_df = _read_prior_entries(incoming, batch_id, ledger_path, max_days)
            new_df = materialize(
                incoming.rows.join(prior_df, prior_df.columns, "left_anti"), "new"
            )
            _write_ledger_entries(new_df, batch_id, ledger_path)
            new_refund_matches = _match_refunds(
                new_df, new_df.unionByName(prior_df), max_days
            )
            matches = new_refund_matches.unionByName(
                _match_refunds(prior_df, new_df, max_days)
            )
            matches.write.mode("overwrite").parquet(f"{matches_path}/batch={batch_id}")

    return run.part("progress").for_each_batch(
        transactions, "append", process_batch, adds_to=matches_path
    )
