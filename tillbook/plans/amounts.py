"""Exact per-category statistics of individual transaction amounts.

Prices repeat, so these operate on counts per distinct amount rather than on raw transactions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.days import month_of
from tillbook.functions.money import cents_to_double, safe_divide
from tillbook.operators.clipping import sigma_clip
from tillbook.operators.joins import choose_join_strategy, lookup_join
from tillbook.operators.ranking import (
    compute_cumulative_distribution,
    top_n_per_group,
    percentile,
    discrete_quantile,
    value_counts,
)
from tillbook.operators.typed_rows import parse_amounts, parse_transactions
from tillbook.workspace import materialize, materialize_with_metrics


def _filter_purchases(transactions: DataFrame) -> DataFrame:
    return parse_amounts(transactions, "category_id").filter(F.col("cents") > 0)


def compute_amount_statistics(transactions: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and percentiles, including refunds."""
    mean = safe_divide("group_sum", "group_rows")
    sum_squared_deviations = F.sum(
        F.col("copies") * ((F.col("cents") - mean) / 100) ** 2
    )
    return (
        compute_cumulative_distribution(
            parse_amounts(transactions, "cents"), "category_id", "cents"
        )
        .groupBy("category_id")
        .agg(
            F.sum("copies").alias("amount_count"),
            F.max(mean / 100).alias("mean_amount"),
            F.sqrt(safe_divide(sum_squared_deviations, F.sum("copies") - 1)).alias(
                "stddev_amount"
            ),
            cents_to_double(F.min("cents")).alias("min_amount"),
            *[
                (percentile("cents", pct) / 100).alias(f"p{pct}")
                for pct in (50, 90, 99)
            ],
            cents_to_double(F.max("cents")).alias("max_amount"),
        )
    )


def find_outliers(transactions: DataFrame) -> DataFrame:
    """Return purchases above their category's upper Tukey `fence`, Q3 + 3 * IQR."""
    purchases = _filter_purchases(transactions)
    q1 = discrete_quantile("cents", 1, 4)
    q3 = discrete_quantile("cents", 3, 4)
    fences = (
        compute_cumulative_distribution(purchases, "category_id", "cents")
        .groupBy("category_id")
        .agg((q3 + 3 * (q3 - q1)).alias("fence"))
    )
    joined = lookup_join(
        purchases, materialize_with_metrics(fences, "fences"), ["category_id"]
    )
    return joined.filter(F.col("cents") > F.col("fence")).select(
        "transaction_id",
        cents_to_double().alias("amount"),
        "date",
        "category_id",
        "customer_id",
        cents_to_double("fence").alias("fence"),
    )


def find_largest_per_month(transactions: DataFrame, n: int = 3) -> DataFrame:
    """Return the `n` largest distinct transactions per category and month, including ties.

    Ranks amounts rather than transactions, so any number of ties stays distributed across tasks.
    """
    group_cols = ["month", "category_id"]
    join_keys = ["month", "category_id", "cents"]
    df = parse_transactions(transactions, "category_id").select(
        month_of("transaction_date").alias("month"),
        "category_id",
        "cents",
        "transaction_id",
        "transaction_date",
        "customer_id",
    )
    amounts = df.select(*join_keys).distinct().dropna()
    top = materialize_with_metrics(
        top_n_per_group(amounts, group_cols, [F.desc("cents")], n, "place"), "top"
    )
    join_fn = choose_join_strategy(top)
    candidates = materialize(
        join_fn(df, top.rows, join_keys, "left_semi").distinct(), "candidates"
    )

    running_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy(F.desc("cents"))
    )
    ranks = (
        candidates.groupBy(*join_keys)
        .count()
        .select(*join_keys, (running_count - F.col("count") + 1).alias("amount_rank"))
        .filter(F.col("amount_rank") <= n)
    )
    return join_fn(candidates, ranks, join_keys).select(
        *group_cols,
        F.col("amount_rank").cast("int"),
        "transaction_id",
        "transaction_date",
        "customer_id",
        cents_to_double().alias("amount"),
    )


def compute_clipped_averages(transactions: DataFrame, limit: float = 4.0) -> DataFrame:
    """Compute each category's sigma-clipped mean purchase, removing outliers until convergence.

    An outlier is an amount more than `limit` population standard deviations from the mean of the
    remaining amounts. `rounds` counts the iterations that removed any.
    """
    purchases = _filter_purchases(transactions).withColumnRenamed("cents", "value")
    clipped = sigma_clip(
        value_counts(purchases, "category_id", "value").rows, "category_id", limit
    )
    return clipped.select(
        "category_id",
        "kept_rows",
        (F.col("all_rows") - F.col("kept_rows")).alias("discarded_rows"),
        F.col("rounds").cast("int"),
        (F.col("raw_mean") / 100).alias("raw_mean"),
        (F.col("kept_mean") / 100).alias("clipped_mean"),
    )
