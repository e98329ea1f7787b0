"""Approximate aggregations using mergeable sketches, whose size does not grow with customer count."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.days import month_of
from tillbook.functions.money import cents_to_double
from tillbook.operators.curation import get_known_category_ids
from tillbook.operators.frequent import find_frequent_values
from tillbook.operators.joins import choose_join_strategy, lookup_join
from tillbook.operators.running import add_row_numbers
from tillbook.operators.typed_rows import parse_transactions
from tillbook.session import overriding, get_parallelism
from tillbook.sinks.snapshots import SnapshotTable
from tillbook.workspace import materialize, materialize_with_metrics

# 2^13 HyperLogLog registers give a standard error of about 1.2%.
_HLL_LOG_REGISTERS = 13
# 2^12 retained hashes give a Jaccard similarity with a standard error below 0.008.
_THETA_LOG_ENTRIES = 12
# A KLL sketch of this size gives a quantile's rank with a standard error below 0.08%.
_KLL_SIZE = 1600
# Per-task memory budget for partial sketches, and the approximate maximum size of each sketch type.
_SKETCH_MEMORY_BYTES = 128 * 1024 * 1024
_HLL_BYTES = 2**_HLL_LOG_REGISTERS
_THETA_BYTES = 16 * 2**_THETA_LOG_ENTRIES
_KLL_BYTES = 24 * _KLL_SIZE

_PERIODS = ("week", "month", "quarter", "year")


def _customer_hash() -> Column:
    # Hash the id because sketches ignore the empty string, which is a valid customer id here.
    return F.xxhash64("customer_id")


def _month() -> Column:
    return month_of("transaction_date").alias("month")


def _in_memory_sketch_aggregation(
    spark: SparkSession, sketch_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily raise the sort-based fallback threshold (default 128) to fit the memory budget."""
    max_groups = str(_SKETCH_MEMORY_BYTES // sketch_bytes)
    return overriding(
        spark, {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": max_groups}
    )


def estimate_monthly_customers(transactions: DataFrame) -> DataFrame:
    """Return the exact row count and estimated distinct customers per month and category."""
    sketch = F.hll_sketch_agg(_customer_hash(), _HLL_LOG_REGISTERS)
    estimates = (
        parse_transactions(
            transactions, "customer_id", "category_id", "transaction_date"
        )
        .groupBy(_month(), "category_id")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_estimate(sketch).alias("customers"),
        )
    )
    with _in_memory_sketch_aggregation(transactions.sparkSession, _HLL_BYTES):
        return materialize(estimates, "estimates")


def store_customer_sketches(transactions: DataFrame, table: SnapshotTable) -> None:
    """Store an HLL sketch of customers per day and category for `estimate_customer_reach`."""
    daily_sketches = (
        parse_transactions(transactions, "customer_id", "transaction_date")
        .groupBy("transaction_date", "category_id")
        .agg(F.hll_sketch_agg(_customer_hash(), _HLL_LOG_REGISTERS).alias("sketch"))
    )
    with _in_memory_sketch_aggregation(transactions.sparkSession, _HLL_BYTES):
        table.replace(daily_sketches)


def estimate_customer_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per week, month, quarter and year."""
    merged = daily_sketches.groupBy("transaction_date").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    period_starts = {period: F.trunc("transaction_date", period) for period in _PERIODS}
    return (
        merged.withColumns(period_starts)
        .unpivot("sketch", list(_PERIODS), "period", "period_start")
        .groupBy("period", "period_start")
        .agg(
            F.count("*").alias("active_days"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
        )
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts per month and category."""
    sketch = F.kll_sketch_agg_bigint("cents", _KLL_SIZE)
    quantiles = [
        cents_to_double(
            F.kll_sketch_get_quantile_bigint(sketch, F.lit(probability))
        ).alias(name)
        for name, probability in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items()
    ]
    estimates = (
        parse_transactions(transactions, "category_id", "transaction_date", "cents")
        .groupBy(_month(), "category_id")
        .agg(F.count("*").alias("amount_count"), *quantiles)
    )
    with _in_memory_sketch_aggregation(transactions.sparkSession, _KLL_BYTES):
        return materialize(estimates, "estimates")


def find_heavy_hitters(transactions: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find customers that account for at least `min_share` of the rows with a customer id.

    The frequent-items sketch has no false negatives. A second pass counts only its candidates,
    which removes false positives and makes the result exact.
    """
    customer = F.col("customer_id")
    ids = transactions.select(customer).dropna()
    candidates = list(find_frequent_values(ids, customer, min_share))
    # Group all other customers under null so they still count toward the total.
    counts = ids.groupBy(
        F.when(customer.isin(candidates), customer).alias("customer_id")
    ).count()
    return (
        counts.withColumn(
            "share", F.col("count") / F.sum("count").over(Window.partitionBy())
        )
        .filter(customer.isNotNull() & (F.col("share") >= min_share))
        .select(customer, F.col("count").alias("estimated_rows"))
    )


def estimate_customer_overlap(
    transactions: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Estimate the Jaccard similarity of the customer sets for each pair of known categories.

    Transactions are aggregated to one theta sketch per category before the self-join. The join
    produces one pair per output row, so its size depends only on the dimension.
    """
    valid_rows = transactions.select("category_id", "customer_id").dropna()
    category_sketches = (
        lookup_join(
            valid_rows, get_known_category_ids(dimension), ["category_id"], "left_semi"
        )
        .groupBy("category_id")
        .agg(F.theta_sketch_agg(_customer_hash(), _THETA_LOG_ENTRIES).alias("sketch"))
    )
    with _in_memory_sketch_aggregation(transactions.sparkSession, _THETA_BYTES):
        materialized = materialize_with_metrics(category_sketches, "audiences")
    numbered = add_row_numbers(materialized, ["category_id"])
    sketches_a, sketches_b = (
        numbered.toDF(f"category_{side}", side, "position") for side in "ab"
    )
    exploded_b = (
        sketches_b.filter(F.col("position") > 1)
        .repartition(get_parallelism(transactions.sparkSession), "category_b")
        .withColumn("position", F.explode(F.sequence(F.lit(1), F.col("position") - 1)))
    )
    pairs = choose_join_strategy(materialized)(exploded_b, sketches_a, ["position"])

    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    union_size = (
        F.theta_sketch_estimate("a") + F.theta_sketch_estimate("b") - intersection_size
    )
    jaccard = F.least(intersection_size / union_size, F.lit(1.0))
    return pairs.select("category_a", "category_b", jaccard.alias("jaccard"))
